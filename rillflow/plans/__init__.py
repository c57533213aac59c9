"""Jobs over the stored tables: each takes a SparkSession and the folder holding the tables and
returns the job's result as a DataFrame."""
