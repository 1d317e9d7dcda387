"""Readers and writers for input tables, date-partitioned tables, exports and scratch storage."""
