"""Reports and jobs, grouped by business area. Each takes a SparkSession and a source database."""
