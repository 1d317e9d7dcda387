"""Payout analytics: data quality checks, app engagement metrics and abuse detection."""
