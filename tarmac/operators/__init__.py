"""Operators: ``DataFrame -> DataFrame`` functions over cleaned flight rows."""
