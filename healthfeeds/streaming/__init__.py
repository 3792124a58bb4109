"""Streaming jobs that incrementally update stored tables as rows or files arrive.

Each stream has its own folder for its checkpoint and tables. None uses a watermark: late rows are
processed like any other, and the final table does not depend on micro-batch boundaries.
"""
