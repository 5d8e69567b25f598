"""Structured Streaming versions of the running trip and complaint jobs.

Each job reads a directory where Parquet files land, keeps its state in a
checkpoint, and runs with an ``availableNow`` trigger: it processes every
file present, in micro-batches, and stops.  Starting it again with the same
checkpoint resumes after the last committed batch, so a stop at any point
neither loses nor repeats a row.
"""
