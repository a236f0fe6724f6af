"""Structured Streaming jobs that keep tables current as new data lands.

Each job reads its source with ``readStream`` and applies every micro-batch
with ``foreachBatch``.  Results are kept as numbered snapshots (one per batch
id), so a batch that is replayed after a restart rebuilds exactly the snapshot
it would have built, and the streaming checkpoint records which batches are
done: stopping at any point and restarting gives the same final tables.
"""
