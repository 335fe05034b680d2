"""Readers for stored tables, landed CSV lines, raw files and the returns file."""
