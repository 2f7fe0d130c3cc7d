"""Batch jobs that keep stored tables up to date. Each takes storage paths and is safe to rerun."""
