"""Readers and writers: table loading, delimited text and graph files."""
