"""Operators that prepare a text corpus for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to the
corpus tables. Nothing outside this subpackage depends on it.
"""
