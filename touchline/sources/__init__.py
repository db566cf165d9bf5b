"""Readers and writers: captured logs, match documents and reader commits."""
