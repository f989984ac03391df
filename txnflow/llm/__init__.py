"""Preparation of text corpora for training language models.

Operators take DataFrames of documents and return DataFrames. ``jobs`` binds
them to the tables of a dataset root with production parameters.
"""
