"""Operators that prepare text corpora for language-model training.

Every operator takes and returns Spark DataFrames and works on any table with
a text column.  ``queries`` holds the ready-made jobs over a folder of tables.
"""
