"""Jobs for chest scans and their nodule annotations."""
