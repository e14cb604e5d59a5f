"""Transformations that take DataFrames or link graphs and return DataFrames."""
