"""Readers of the input tables, the inbox listing and saved pages."""
