"""Operators that prepare text corpora for training language models.

Each module holds one operator over a DataFrame; ``queries`` applies them to a folder of tables.
"""
