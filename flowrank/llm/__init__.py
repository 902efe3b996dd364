"""Operators that prepare text for training language models.

Every operator takes DataFrames and returns one; the ``*_job`` functions apply
them to the tables of a folder.
"""
