"""Jobs for the roster of groups and students: applying changes with constraints, auditing and restoring."""
