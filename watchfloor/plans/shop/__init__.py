"""The shop's clickstream."""
