"""Batch jobs and their shared booking-specific transformations.

Each job takes a SparkSession and the raw source directory and returns a DataFrame. Jobs with exact
results have a plain SQL reference implementation in ``sql/<job>.sql``, and the tests compare the two.
"""
