"""Jobs that compare exported DEV and PROD database schemas."""
