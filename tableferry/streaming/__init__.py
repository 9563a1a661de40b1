"""Continuous transfers and audit monitors built on Structured Streaming.

Each function starts and returns a streaming query. Restarting with the same checkpoint location
resumes the query, and replaying a batch after a crash is idempotent. Late data is never dropped.
"""
