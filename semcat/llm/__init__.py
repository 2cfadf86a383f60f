"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents (or web pages); every
operator takes DataFrames with an id and a text column and works on whole
tables and whole texts. ``jobs`` applies them to a folder of tables.
"""
