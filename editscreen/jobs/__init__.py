"""Batch jobs with multiple stages or persistent output: training, backfills and hourly runs."""
