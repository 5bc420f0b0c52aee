"""Batch jobs that read, transform, publish and report."""
