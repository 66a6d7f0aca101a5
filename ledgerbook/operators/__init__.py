"""DataFrame-to-DataFrame operators: validation, keyed merges, posting legs,
interval joins and message chunking."""
