"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; :mod:`monthlens.llm.queries`
applies them to whole tables. Nothing else in the library imports this package.
"""
