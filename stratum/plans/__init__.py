"""The plug-in vehicle registration pipeline, composed from ``stratum.operators``."""
