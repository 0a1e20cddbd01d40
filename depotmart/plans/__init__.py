"""Batch jobs that compose operators, validate the results and write them to a warehouse."""
