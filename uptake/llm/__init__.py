"""Corpus preparation for language-model training: filters, deduplication, scoring, mixing, sharding.

Each module holds one operator with its own interface and one query of (spark, folder) that applies
it to a whole table. ``words`` and ``postings`` hold the array code they share.
"""
