"""Decoding, validation and ingestion of requests that add, merge or split storages."""
