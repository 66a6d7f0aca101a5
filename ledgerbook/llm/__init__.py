"""Preparation of language-model training text: quality rules, deduplication,
scans, source mixing, archiving and packing, as Spark jobs over documents."""
