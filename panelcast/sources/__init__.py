"""Readers and writers for tables and files on shared storage."""
