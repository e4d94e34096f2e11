"""Reporting queries that compute measures for fixed pages, saved filters and ad hoc requests."""
