"""Preparation of text corpora for training language models.

Each module holds one operation on a table of documents (or embeddings);
``jobs`` applies them to the tables of a folder.  Nothing outside this package
imports it.
"""
