"""Structured Streaming jobs that keep the analyses current as input files arrive."""
