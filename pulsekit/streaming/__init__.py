"""Structured Streaming versions of the bucket, daily and new-user tables and of the alert job."""
