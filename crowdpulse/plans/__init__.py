"""Composed jobs: the named queries over stored tables, and the end-to-end pipeline."""
