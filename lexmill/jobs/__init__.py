"""Restartable batch jobs that read input directories and publish to output directories."""
