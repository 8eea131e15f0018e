"""Structured Streaming jobs built on the batch operators.

All jobs use ``foreachBatch`` with a checkpoint.  Per-batch outputs are
written to ``batch_id`` partitions with dynamic overwrite, so a batch that
is replayed after a failure or restart replaces its own output: together
with the checkpoint this gives exactly-once results on file sinks.
"""
