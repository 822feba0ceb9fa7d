"""Structured Streaming jobs. All of them resume after a restart without losing or duplicating rows.

They apply the batch operators to one bounded micro-batch at a time. Titles are tracked in Spark's keyed state
store; a Bloom filter, which is shared across all keys, is persisted as a regular table.
"""
