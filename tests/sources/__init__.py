"""Tests for readers, ingest jobs, sinks and the CLI."""
