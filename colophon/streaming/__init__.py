"""Structured Streaming jobs over the event tables.

Every job reads its source as a file stream with a declared schema, keeps
its progress in a checkpoint under the shared checkpoint folder, and writes
with exactly-once semantics, so a stop and restart from the checkpoint gives
the same final result.  ``Trigger.AvailableNow`` processes what has arrived
and stops; the same code runs continuously with a processing-time trigger.
"""
