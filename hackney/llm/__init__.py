"""Operators that prepare text for training language models.

Each module holds one operator with a general interface, and a thin query
function ``(spark, tables_dir) -> DataFrame`` that applies it to a whole table.
"""
