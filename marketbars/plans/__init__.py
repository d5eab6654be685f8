"""End-to-end jobs: the daily load, rebuilds, backfills, maintenance, reports."""
