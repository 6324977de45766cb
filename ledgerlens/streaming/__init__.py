"""Structured Streaming jobs. Each returns a writer to start with the trigger of your choice."""
