"""Readers of landed documents and warehouse tables, and table writers."""
