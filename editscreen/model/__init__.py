"""The boosted-tree bot classifier: portable model format, scoring, and training with MLlib."""
