"""Readers and writers: the raw export, cleaned tables, change feeds, matrix entries and shared work folders."""
