"""Readers, writers, catalog registration and dated landing of raw inputs."""
