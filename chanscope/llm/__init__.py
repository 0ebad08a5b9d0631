"""Operators for preparing language-model training data.

Each module holds one operator with a general interface; ``jobs`` holds the
ready-made jobs over the corpus tables.
"""
