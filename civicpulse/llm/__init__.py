"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this subpackage. Each module holds one operator with a general
interface, and a thin job taking ``(spark, data_dir)`` that applies it to a whole table.
"""
