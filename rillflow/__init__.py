"""rillflow: cleaning, stream monitoring, change capture and analytics jobs on Apache Spark.

Every operator is a plain function from DataFrame to DataFrame (composable with
``DataFrame.transform``); every job in :mod:`rillflow.plans` takes a SparkSession and
the folder that holds the input tables.
"""

__version__ = "0.1.0"
