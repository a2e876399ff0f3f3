"""tessera: composable Spark DataFrame jobs for key-value processing, statistics,
text matching, frequent patterns, property graphs and micro-batch ingest.

Every public function takes and returns DataFrames (or a SparkSession plus
paths) and leaves planning to Catalyst; see README.md for the job catalogue.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
