"""Readers and writers: registry tables, the change feed, CSV exports."""
