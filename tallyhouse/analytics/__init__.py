"""Analytical warehouse queries not covered by the dashboard."""
