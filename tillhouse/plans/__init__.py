"""Batch jobs, each of which reads the previous job's output."""
