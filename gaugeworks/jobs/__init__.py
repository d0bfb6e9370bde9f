"""Job tracking: the status log, queue messages and operational reports."""
