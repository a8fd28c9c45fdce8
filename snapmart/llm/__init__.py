"""Operators for preparing text corpora for language-model training.

Each module holds one operator over tables of documents, pages or
conversations; `jobs` has one entry point of (spark, folder) per operator.
"""
