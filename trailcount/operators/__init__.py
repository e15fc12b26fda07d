"""Reusable DataFrame operators: ordered series windows, quality checks, reshaping, joins."""
