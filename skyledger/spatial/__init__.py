"""Exact spatial proximity queries that avoid all-pairs comparisons in dense regions.

A *site* is a distinct pair of coordinates, regardless of the names it is stored under.
"""
