"""Structured Streaming jobs: the collector attempt log and arriving export files."""
