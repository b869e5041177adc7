"""Operators that prepare large text corpora for language-model training.

Each module holds one operator over a table of documents (or conversations)
with its own parameters. ``queries`` applies them to the tables of a folder.
"""
