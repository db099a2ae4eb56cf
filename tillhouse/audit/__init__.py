"""Audit logging and monitoring reports for job runs."""
