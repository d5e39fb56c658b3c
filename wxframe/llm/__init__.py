"""Operators that prepare text for training language models.

Every module holds one operator with its own DataFrame interface, and a
function of (spark, data_dir) that runs it over a stored table.  Nothing else
in ``wxframe`` imports this package.
"""
