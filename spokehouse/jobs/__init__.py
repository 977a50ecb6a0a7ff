"""Batch jobs that write to the warehouse. Jobs are idempotent unless documented otherwise."""
