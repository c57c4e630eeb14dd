"""Declared schemas, table readers and writers, and input checks."""
