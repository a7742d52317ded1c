"""The live HTTP request feed."""
