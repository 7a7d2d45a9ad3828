"""Reusable DataFrame -> DataFrame building blocks of the table jobs."""
