"""Sinks for catalog tables and files. A failed table write leaves the table unchanged."""
