"""Annual compensation jobs."""
