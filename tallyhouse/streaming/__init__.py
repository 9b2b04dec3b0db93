"""Structured Streaming jobs that keep tables current as bronze files arrive."""
