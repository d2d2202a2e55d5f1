"""Graph algorithms on ``(source, target)`` edge DataFrames, implemented as iterative joins and aggregations.

Each iteration is materialized to shared storage, so an executor failure recomputes at most part of one iteration.
"""
