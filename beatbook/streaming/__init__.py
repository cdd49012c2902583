"""Structured Streaming jobs that keep warehouse tables current and survive restarts."""
