"""Archived web server logs."""
