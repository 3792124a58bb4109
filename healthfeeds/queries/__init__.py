"""Results over the landed tables, each a function of a session and the folder of those tables.

That folder may be a workspace, in which the jobs keep every row that they have read.

A query shows what a load would produce, or answers a question about the feeds. Loading partner
files and storing the outcome is the work of `healthfeeds.jobs`, which runs the same plans. The
few queries that have to write take a ``folder``, by default a new one in the shared scratch space.

The ``*_sql`` modules state the same results in plain DuckDB SQL, which the tests compare with.
"""
