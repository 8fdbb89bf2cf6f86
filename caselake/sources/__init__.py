"""Readers and writers for the source feed, data lake zones, databases and the SQL catalog."""
