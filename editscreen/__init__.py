"""Classify edits in wiki change feeds as bot or human with Apache Spark."""
