"""Restartable batch jobs that modify a bucket or write tables."""
