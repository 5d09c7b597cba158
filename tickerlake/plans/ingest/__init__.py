"""Ingestion jobs: stores, loads, merges and load bookkeeping."""
