"""Preparation of text corpora for language-model training.

Each module holds one operator with its own general interface, and a thin job of
``(spark, tables_dir)`` that applies it to a whole table.
"""
