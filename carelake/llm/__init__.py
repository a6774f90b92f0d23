"""Operators for preparing language-model training data with Spark.

Each module holds one operator over a table of documents, conversations or
vectors; ``jobs`` holds the functions that apply them to a tables folder.
Nothing outside this package imports it.
"""
