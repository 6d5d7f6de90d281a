"""Incremental jobs on Structured Streaming.

Both jobs keep a request log and per-batch deltas instead of mutating a
table in place. Each micro-batch (1) appends its rows to the log under its
batch id, replacing that batch's folder, so a replayed batch writes the same
files once; (2) recomputes only the keys it touched from their whole logged
history, so rows that arrive late are placed by their order, not by their
arrival; (3) writes those keys' results under its batch id. Readers take
each key's result from the latest batch that touched it. The stream's
checkpoint records which batches are done, so a restart neither loses nor
repeats a batch.
"""
