"""Data quality and row reconciliation reports for the editors of a release."""
