"""Structured Streaming jobs that keep derived state current.

Every job writes an append-only changelog, one folder per micro-batch
(``batch_id=N``), overwritten when a batch is re-run after a failure, so the
sink is idempotent.  Every few batches a snapshot of the compacted state is
written, so readers combine the newest snapshot with the batches after it
and a long-running stream's read cost stays bounded.
"""
