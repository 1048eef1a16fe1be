"""Preparing text corpora for language-model training: deduplication, decontamination, scoring, mixing, sharding.

Each module holds one operator with a general interface; :mod:`quarry.llm.jobs` applies them to the tables
of a data folder.
"""
