"""Operators that prepare text and vectors for training language models.

Each module holds one operator with a general interface over DataFrames; ``queries`` applies
them to the tables of a folder. Nothing else in the package imports this subpackage.
"""
