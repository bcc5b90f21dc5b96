"""Operator tests on small datasets, including code paths normally reached only by large inputs."""
