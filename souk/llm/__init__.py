"""Preparation of text corpora for language-model training.

Each module is one operation on DataFrames of documents, pages or
conversations; nothing else in the library imports this package.
"""
