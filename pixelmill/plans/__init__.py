"""End-to-end jobs that chain operators, run Spark actions and write tables.

Jobs never overwrite or delete data at the paths they are given. Results are written to new paths
or appended idempotently.
"""
