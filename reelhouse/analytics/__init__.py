"""Reports, audits and histories computed from the lake's data."""
