"""Readers for the inputs: topic records (Kafka or a table of records), text files and tables."""
