"""Readers for external sources: parallel database imports into Avro."""
