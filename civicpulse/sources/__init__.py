"""Readers and writers: declared schemas, registration, ingest, CSV and keyed tables."""
