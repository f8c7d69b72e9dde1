"""Operators that prepare text for training language models.

Each module holds one operator.  An operator takes DataFrames, names its input
columns as arguments and returns a DataFrame.  The ``*_table`` functions apply an
operator to a data folder.  Nothing else in the library imports this package.
"""
