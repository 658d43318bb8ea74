"""Persistent indexes that are built once and serve lookups without rescanning the corpus."""
