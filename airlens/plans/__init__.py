"""End-to-end jobs: ingest, clean, aggregate, daily runs, backfills and reruns."""
