"""Structured Streaming jobs: live figures, line ingest and registry publishing.

All sinks are idempotent per micro-batch (a batch rewrites its own snapshot folder
and then commits it), so a batch replayed after a failure or restart overwrites
rather than double-counts.  Checkpoints live under the shared checkpoint folder.
"""
