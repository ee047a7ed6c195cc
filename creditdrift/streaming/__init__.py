"""Continuous loads of landed documents."""
