"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a DataFrame interface and the query that
applies it to the stored tables of a folder.
"""
