"""Default capture and screening settings. Each can be overridden with a job argument."""

SAMPLE_RATE = 0.2
SEED = 42
BATCH_SECONDS = 5
EDIT_BUDGET = 40_000
FP_RATE = 0.1

# Offline evaluation predicts bot for scores at or above this threshold.
OFFLINE_THRESHOLD = 0.5
# Live screening flags scores strictly above this threshold, accepting false positives for higher recall.
ONLINE_THRESHOLD = 0.2

# The name of the deployed filter in a table of stored filters.
DEPLOYED_FILTER = "blocklist"
