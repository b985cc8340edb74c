"""Operators that turn raw pages, documents and chats into training data for language models.

Each operator takes and returns DataFrames. Added columns overwrite input columns of the same name.
Nothing else in the library depends on this package.
"""
