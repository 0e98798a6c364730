"""Continuous jobs on Structured Streaming, restartable without loss or repeats."""
