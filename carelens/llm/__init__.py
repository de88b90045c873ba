"""Preparing large text corpora for language-model training.

Each module holds one operation: an operator that takes DataFrames and a
``*_report`` function that applies it to the ``documents`` table of a folder.
"""
