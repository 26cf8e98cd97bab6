"""Batch jobs: each module holds DataFrame functions and jobs that read a folder of tables."""
