"""Operators that prepare text corpora for language-model training.

Every operator takes and returns Spark DataFrames and works on whole tables.
Nothing else in ``folioscope`` imports this subpackage.
"""
