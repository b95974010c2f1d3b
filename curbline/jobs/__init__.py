"""Batch jobs that build and maintain warehouse tables."""
