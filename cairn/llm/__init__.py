"""Preparing text corpora for language-model training: extraction, cleaning, deduplication, mixing, packing.

Each module holds one operator over DataFrames and the job that applies it to a folder of tables.
Nothing else in the library imports this package.
"""
