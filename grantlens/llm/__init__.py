"""Operators for preparing language-model training text, as Spark jobs.

Each module holds one operator working on DataFrames with an id and a text (or vector,
or URL) column; ``queries`` applies them to the tables of an input folder.
"""
