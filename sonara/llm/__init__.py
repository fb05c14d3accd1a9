"""Preparing text, page and embedding corpora for model training.

Each module holds one operator (DataFrame in, DataFrame out) and the job that
applies it to a folder of tables. Nothing outside this package imports it.
"""
