"""Readers for landed feeds and files, and writers for tables and exports."""
