"""Data sources and sinks: ledgers, sheet folders, the warehouse and scratch storage."""
