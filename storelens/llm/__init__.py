"""Operators for preparing text corpora for training language models.

Each module holds one operator: a function of DataFrames with its own
parameters. ``jobs`` applies them to the ``documents`` table of a data folder.
"""
