"""Readers and writers for input tables, log files, topics, day-partitioned tables and the shared working directory."""
