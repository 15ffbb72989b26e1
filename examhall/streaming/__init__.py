"""Structured Streaming jobs: grading, acceptance, sessions, cut-off and audit as rows arrive."""
