"""Reusable DataFrame operators (compositions of built-in Spark operators)."""
