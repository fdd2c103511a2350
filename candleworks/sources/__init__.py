"""Readers and writers: stored tables, REST pages, CSV exports, the REST source."""
