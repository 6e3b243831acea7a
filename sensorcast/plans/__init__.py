"""End-to-end jobs: backfill, daily increment, training, scoring, comparison and dashboards."""
