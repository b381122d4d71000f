"""Preparing text corpora for training language models.

Operators take and return DataFrames; ``jobs`` applies them to a folder of stored
tables. Nothing else in the package imports this one.
"""
