"""Idempotent batch updates of stored tables. Each takes DataFrames and a store, and commits once."""
