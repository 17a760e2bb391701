"""Operators that prepare text, page and embedding tables for training language models.

Every module holds one operator with a general interface, and one thin job
taking ``(spark, data_dir)`` that applies it to a whole table.  Nothing
outside this subpackage imports it.
"""
