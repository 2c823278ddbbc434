"""Operators that clean, filter, deduplicate, mix and tokenize text corpora on Spark.

Each module holds one operator with a general interface over DataFrames;
``jobs`` applies the operators to a folder of tables.
"""
