"""Queries over the lineage graph produced by storage merges and splits."""
