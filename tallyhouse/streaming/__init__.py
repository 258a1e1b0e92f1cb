"""Structured Streaming jobs. Each micro-batch is one warehouse commit."""
