"""Classifiers that are fitted on Spark, saved to a folder and applied to DataFrames."""
