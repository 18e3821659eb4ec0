"""Relational steps of the pipeline, each a DataFrame -> DataFrame function."""
