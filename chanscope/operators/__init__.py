"""Reusable DataFrame -> DataFrame operators of the report jobs and side jobs."""
