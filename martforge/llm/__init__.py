"""Operators that prepare text corpora for training language models.

Each module holds one operator: a general function from DataFrames to a
DataFrame, and a ``*_job`` function that applies it to the tables of a folder.
"""
