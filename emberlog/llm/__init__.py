"""Operators for preparing language-model training data.

Each module holds one operator over DataFrames; ``queries`` applies them to a folder of tables.
Operators take the names of the columns they read, and add their results beside the others.
"""
