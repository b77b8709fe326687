"""Reading landed export documents and storing layer tables."""
