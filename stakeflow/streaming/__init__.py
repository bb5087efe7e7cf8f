"""Structured Streaming versions of the feed jobs.

Each function takes a streaming DataFrame (any source: files landing in a
folder, a message bus) plus output and checkpoint locations, and starts a
query.  Progress and state live in the checkpoint folder, so a stopped
query restarts from its last committed batch; sinks are either the
exactly-once file sink or ``foreachBatch`` writes published per batch.
"""
