"""Readers for the log and its lookup tables."""
