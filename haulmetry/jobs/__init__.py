"""Batch jobs that write to topics and tables. Rerunning a job does not duplicate table rows."""
