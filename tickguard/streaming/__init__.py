"""Structured Streaming jobs: gate the topic into lake zones and flag price swings."""
