"""Corpus preparation for language-model training: filters, deduplication,
decontamination, source mixing and web-archive derivatives on Spark.

Operators take and return DataFrames; ``queries`` applies each of them, with
production parameters, to the tables of a data folder.
"""
