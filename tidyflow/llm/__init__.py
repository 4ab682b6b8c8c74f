"""Operators that prepare text corpora for training language models.

Every module holds one operator on DataFrames of documents or pages, and a
``*_job`` function that applies it to the tables of a folder.
"""
