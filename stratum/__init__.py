"""stratum: layered (Bronze / Silver / Gold) analytics on Spark.

Reusable DataFrame operators for ingesting semi-structured exports with lineage,
profiling raw rows, cleaning and deduplicating them, recording data-quality
checks, modelling a star schema, publishing business views, auditing runs and
keeping summaries fresh in batch or streaming mode.  ``stratum.plans`` composes
them into a plug-in vehicle registration pipeline.
"""

from stratum.context import RunContext

__all__ = ["RunContext"]
