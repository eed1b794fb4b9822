"""Predefined queries over a directory of the insurer's tables. Each takes ``(spark, data_dir)``.

Queries that write output use the session's checkpoint directory; use ``claimsift.plans`` for persistent paths.
Where a result can be expressed in plain SQL, a ``_SQL`` constant follows the query. It is a DuckDB reference
implementation, written for clarity rather than speed, and the tests validate the query against it.
"""
