"""Execution plan helpers for checkpointing, parallelism and avoiding repeated evaluation."""
