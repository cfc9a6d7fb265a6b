"""Reusable DataFrame steps: partitioned stores, dimension joins and cogroup,
and write-log resolution for versioned records."""
