"""Reusable DataFrame -> DataFrame steps.

Operators take column names as arguments, never read tables and never collect
rows to the driver; every one is a plan Catalyst can optimise as a whole.
"""
