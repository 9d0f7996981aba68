"""Structured Streaming versions of the feed and messenger jobs.

Logs are read as file streams in arrival order. Every query checkpoints its offsets and
state, and its sink writes are idempotent per micro-batch, so a stop and restart at any
point - or a lost executor - ends in the same sink as an uninterrupted run.
"""
