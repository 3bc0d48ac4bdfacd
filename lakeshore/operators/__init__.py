"""Reusable DataFrame operators: relational, joins, running aggregates, documents,
table changes, text and machine-learning helpers."""
