"""Preparing text for language-model training.

Each module holds one operation on a table of documents (or vectors, or
messages) and the query that applies it to the tables of a folder.
"""
