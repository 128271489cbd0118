"""Structured Streaming forms of the rollup, scoring and late-truth daily comparison."""
