"""Structured Streaming jobs that keep the detail layer and derived tables current from arriving extract files."""
