"""Skew-tolerant joins, rankings, running aggregates and clustering with exact results."""
