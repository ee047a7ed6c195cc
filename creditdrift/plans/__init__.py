"""Compositions of operators into jobs."""
