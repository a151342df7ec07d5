"""Preparing text corpora and embeddings for training language models.

Operators take DataFrames and return DataFrames; ``jobs`` applies them to a
folder of tables.  Nothing else in the library imports this package.
"""
