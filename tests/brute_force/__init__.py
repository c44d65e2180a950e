"""Naive single-process reference implementations of the jobs that can't be expressed in SQL."""
