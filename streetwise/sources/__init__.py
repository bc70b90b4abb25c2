"""Readers of the input tables and writers of the exported ones."""
