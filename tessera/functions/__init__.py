"""Column-level building blocks: text terms, normalisation, collections."""
