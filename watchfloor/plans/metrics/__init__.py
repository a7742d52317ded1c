"""Broker metrics."""
