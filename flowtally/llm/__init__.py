"""Operators and queries that turn raw documents and web pages into training data.

Each module holds one operator and the query that applies it to a table folder.  The
operators take DataFrames and column names; the queries take ``(spark, tables_dir)``.
"""
