"""Readers and writers: source tables, dated snapshots, API pages, tables."""
