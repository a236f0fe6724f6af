"""Preparation of text corpora for language-model training.

One module per operator.  Each has a general function over DataFrames and, at its end, a job
``f(spark, table_dir)`` that applies it to the tables of a folder with production settings.
"""
