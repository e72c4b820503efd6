"""Data quality: constraint checks, business rule audits, and fact table reconciliation."""
