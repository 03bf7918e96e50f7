"""Operators that turn raw documents, web pages and vectors into training data.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables. Nothing outside this package imports it.
"""
