"""Warehouse inventory: counts, transfers and purchases."""
