"""Readers and writers: landed tables, message streams and sinks."""
