"""Whole jobs over a folder of captured tables, one function per result.

Each function takes a SparkSession and the folder holding the tables and
returns the result as a DataFrame, leaving the action to the caller.
"""
