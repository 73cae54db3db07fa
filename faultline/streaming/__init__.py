"""Continuous maintenance of failure state and edges from streamed inputs."""
