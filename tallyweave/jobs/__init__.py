"""Batch jobs that read their input and publish one complete output directory."""
