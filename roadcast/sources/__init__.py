"""Readers and writers: input tables, broker streams, the bucket store and key-value exports."""
