"""brickyard: dataset catalogue, RDF graph build and query, snapshot and bulk-load ledger jobs on Spark.

Every job is a function from DataFrames to DataFrames built with the DataFrame API, so Catalyst plans
the whole pipeline and the same code runs on a laptop or on a large cluster.
"""

__version__ = "0.1.0"
