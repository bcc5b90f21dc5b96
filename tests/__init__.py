"""Test suite for foldwise."""
