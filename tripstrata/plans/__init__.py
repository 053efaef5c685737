"""Batch jobs that populate the lake: setup, extract, transform, trusted, and their reruns."""
