"""Structured Streaming jobs over the invoice line feed.

The feed is a folder of Parquet files that grows as lines arrive.  Every job
reads it with ``readStream`` and a declared schema, keeps its progress in a
checkpoint folder (offsets, commits and any operator state), and writes its
output idempotently per micro-batch, so a stopped job resumes where it left
off without loss or double counting.
"""
