"""Whole jobs: they read the logs, run the operators and write their results."""
