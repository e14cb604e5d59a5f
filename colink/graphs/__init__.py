"""Iterative algorithms on the link graph and the recommendation graph.

Each iteration is materialized to shared scratch storage. This truncates the lineage, so losing an
executor only requires recomputing part of one iteration.
"""
