"""Readers, validated ingest, CSV input and output, and the model store."""
