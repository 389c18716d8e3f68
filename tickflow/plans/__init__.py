"""Whole jobs: each function takes a SparkSession and the folder holding the
input datasets, composes readers and operators, and returns a DataFrame."""
