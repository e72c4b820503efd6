"""Batch write jobs: provisioning, bulk loads, full refresh and incremental merges."""
