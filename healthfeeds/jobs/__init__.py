"""End-to-end jobs that ingest partner files, then store and publish the results.

Jobs are idempotent: rerunning an interrupted job with the same run id completes the remaining
work without repeating finished steps. Input folders are treated as read-only.
"""
