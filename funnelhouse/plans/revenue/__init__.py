"""Conversion and revenue reports."""
