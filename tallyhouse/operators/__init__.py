"""Operators shared by batch and streaming jobs."""
