"""Column expressions shared by the jobs; all built from pyspark.sql.functions."""
