"""Streaming and incremental versions of the bank jobs."""
