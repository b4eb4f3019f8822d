"""Test helpers: synthetic inputs and row-by-row reference implementations of the jobs."""
