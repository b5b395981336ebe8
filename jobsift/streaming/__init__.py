"""Structured Streaming jobs: inbox staging, status log, triage and page
capture, each restartable from its checkpoint."""
