"""Complete jobs: each takes a SparkSession and the folder holding its inputs and returns a DataFrame."""
