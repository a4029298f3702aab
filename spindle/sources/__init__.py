"""Declared schemas, table loading and file round trips."""
