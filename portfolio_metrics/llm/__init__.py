"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function of DataFrames and parameters, and
a ``*_job(spark, data_dir)`` that applies it to the whole ``documents`` table.
"""
