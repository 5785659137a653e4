"""Operators that prepare text for training language models.

Each module holds one operator as functions from DataFrames to a DataFrame;
``queries`` applies them to the text tables of a folder.
"""
