"""Clients, payments, contracts and staff."""
