"""Composition of the operators into the workspace model and scheduled jobs."""
