"""Batch jobs that write to a warehouse. Each can be safely interrupted at any point and rerun."""
