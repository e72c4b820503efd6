"""The five dashboard reports and filter options, for single or batched requests, and ad-hoc SQL."""
