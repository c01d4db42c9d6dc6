"""Reusable column expressions for row-level business rules."""
