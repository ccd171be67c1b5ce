"""Readers and writers for files, catalog tables, databases, key-value tables and topics."""
