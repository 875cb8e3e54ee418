"""Structured Streaming jobs over broker records (Kafka topic or a folder of record files)."""
