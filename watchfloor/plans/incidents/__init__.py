"""Correlated incidents."""
