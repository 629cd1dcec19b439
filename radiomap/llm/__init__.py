"""Corpus preparation for training text models: filtering, near duplicates, mixing, sharding, scans and counts.

Every operator takes a DataFrame of documents and returns a DataFrame. ``jobs`` applies the
operators, with the parameters used in production, to the tables of one folder.
"""
