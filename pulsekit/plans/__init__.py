"""End-to-end jobs: each reads a lake folder and returns (and, where it is a job's duty, stores) a table."""
