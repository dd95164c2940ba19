"""Loads that write to a store. Each validates before writing and can be rerun to recover from a failure."""
