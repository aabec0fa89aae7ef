"""Structured Streaming jobs that incrementally update stored features, labels and scores.

Each job processes all available input and returns its output table. Rerunning a job with the same
target resumes from its checkpoint.
"""
