"""Operators that turn a raw text corpus into language-model training data.

Each module holds one operator with a general interface and, at its end, a job of
``(spark, folder)`` that applies it to a whole table of that folder.
"""
