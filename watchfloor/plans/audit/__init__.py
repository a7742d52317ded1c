"""The SQL audit feed."""
