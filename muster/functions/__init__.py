"""Reusable column expressions. Each value-level rule is defined once, in this package."""
