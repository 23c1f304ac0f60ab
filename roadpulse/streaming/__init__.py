"""Structured Streaming ingest: raw reading batches and landed hourly files."""
