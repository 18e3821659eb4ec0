"""Readers and writers: stored tables, comment exports, landed API pages, the ledger."""
