"""Readers and writers: stored tables, the landing folder, the raw load and export."""
