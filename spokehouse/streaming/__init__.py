"""Structured Streaming jobs whose output tables are eventually consistent with the batch jobs.

Snapshots can arrive days late and must still be processed, so no job sets a watermark. State is
stored in tables partitioned by day, and each micro-batch reads only the affected partitions.
Every update is idempotent, so replaying a micro-batch after a restart is safe.
"""
