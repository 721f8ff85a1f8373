"""Whole jobs: from stored tables or raw files to results, runnable from the
command line."""
