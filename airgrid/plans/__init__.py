"""Composite jobs: the daily load, backfills and enrichment rounds."""
