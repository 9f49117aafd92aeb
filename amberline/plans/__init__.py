"""Batch jobs that chain operators and update the stored state."""
