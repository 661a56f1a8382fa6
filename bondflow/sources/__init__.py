"""Readers and writers: tables with explicit schemas, HTML corpora, CSV and JSON."""
