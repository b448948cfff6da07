"""Readers for the raw shop feeds and the CSV ledger folder."""
