"""Exact reports over the detail layer."""
