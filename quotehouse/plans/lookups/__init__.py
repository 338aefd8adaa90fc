"""Lookups against the stored quotes: single SQL queries and bulk lookups."""
