"""Native column expressions. Nothing here runs Python on an executor."""
