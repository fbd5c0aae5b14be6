"""Readers of the stored inputs."""
