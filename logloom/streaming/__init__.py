"""Structured Streaming forms of the jobs: the same transforms over streaming DataFrames."""
