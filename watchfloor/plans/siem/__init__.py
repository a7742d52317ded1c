"""Normalised security events and the event store."""
