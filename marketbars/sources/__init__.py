"""Readers and parsers of the landed data: tables, provider replies, warehouse rows."""
