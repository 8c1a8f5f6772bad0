"""Report and dashboard metrics, computed for all owners and months at once."""
