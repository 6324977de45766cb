"""Request rate limiting and task queue jobs."""
