"""Persisted tables that are updated incrementally per delivery instead of fully refreshed."""
