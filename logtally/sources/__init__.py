"""Readers for stored tables, log files and live streams, all with explicit schemas."""
