"""Operators that prepare text for language-model training.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to a folder of tables.  Texts are cut into words, hashed and
scored in Arrow batches on the executors; joins, grouping and state that
depends on more than one document are Spark's.
"""
