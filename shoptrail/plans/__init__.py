"""Batch jobs grouped by domain. Each takes a SparkSession and a source and returns its report as a DataFrame."""
