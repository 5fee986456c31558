"""Readers and writers for source databases, hand-off files and warehouse tables."""
