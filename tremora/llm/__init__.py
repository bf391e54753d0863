"""Operators for preparing text and vectors for model training.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies them to
the tables of a folder. ``shipping`` sends the package to the executors.
"""
