"""Apply a change feed to the snapshot and analyze its impact on the next release."""
