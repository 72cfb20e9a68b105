"""Preparing large text corpora for model training: quality rules, duplicates, privacy, packing and token files.

Nothing else in the package imports this one; it may use the package's general helpers.
"""
