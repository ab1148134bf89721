"""Shared test data builders and independent reference implementations."""
