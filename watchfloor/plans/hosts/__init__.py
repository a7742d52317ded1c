"""Host intrusion alerts."""
