"""Compact, mergeable sketches that approximate queries too expensive to compute exactly on every run."""
