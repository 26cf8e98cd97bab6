"""Structured Streaming jobs that keep the batch jobs' outputs current as input lands."""
