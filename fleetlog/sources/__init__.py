"""Readers and writers: the given tables, log files, topic folders and the landing tables."""
