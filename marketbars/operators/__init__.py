"""Relational operators over bars, snapshots, replies, watch lists and runs."""
