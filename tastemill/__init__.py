"""Frequent itemset mining, similarity search and rating prediction on Spark DataFrames."""

__version__ = "0.1.0"
