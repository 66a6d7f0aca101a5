"""Readers for ledger extracts: landed Parquet tables and raw CSV extract files."""
