"""Readers for delivered files and input tables, and the zones that results are published to."""
