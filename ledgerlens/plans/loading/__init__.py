"""Jobs that load, export, validate and generate tables."""
