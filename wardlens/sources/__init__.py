"""Readers and writers for raw tables, landed files, output tables and the catalog."""
