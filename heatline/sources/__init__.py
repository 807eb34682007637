"""Readers and parsers that turn tables, files, topics and lists into DataFrames."""
