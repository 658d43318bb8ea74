"""Readers for input tables and text files, and writers for intermediate and final results."""
