"""Structured Streaming jobs that incrementally update warehouse tables as files arrive."""
