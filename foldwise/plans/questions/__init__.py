"""Jobs for question pairs and free text."""
