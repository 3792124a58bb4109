"""Business logic for each feed, expressed as DataFrame transformations.

These functions do not read partner files, publish results or depend on the current time. The same
plans are shared by the table queries, file jobs and streaming jobs.
"""
