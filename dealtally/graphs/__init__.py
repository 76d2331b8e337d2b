"""Graph aggregations over reporting hierarchies, ownership, renewals and duplicate accounts."""
