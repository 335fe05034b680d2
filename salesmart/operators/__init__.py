"""Reusable DataFrame operators: dense ids, first-wins picks, merges, checks, joins."""
