"""Data sources and sinks: tables, files, queues and databases."""
