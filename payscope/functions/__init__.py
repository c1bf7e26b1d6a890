"""Reusable column expressions and order statistics."""
