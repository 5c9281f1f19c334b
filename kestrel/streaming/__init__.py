"""Structured Streaming versions of the jobs.

Each job reads a folder of appended Parquet or CSV files as a stream, keeps its
running state in Spark's state store (counts, sums, current winners, unpaired
readings), and writes every micro-batch's changed rows into a versioned table
(see ``kestrel.streaming.versioned``). A restart resumes from the checkpoint
location without losing or double-counting input.
"""
