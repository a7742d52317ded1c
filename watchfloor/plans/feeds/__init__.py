"""Cross-feed jobs, including the end-to-end pipeline from raw feeds to incidents."""
