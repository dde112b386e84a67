"""Reusable column expressions and statistics built from Spark's built-in functions."""
