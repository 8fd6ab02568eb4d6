"""Incremental jobs over price lines as they land.

Each job reads a stream of landed lines (for example new Parquet files in a
landing folder), keeps its progress in a checkpoint folder so a restart
resumes where it stopped, and writes its tables idempotently per micro-batch
so a replayed batch never duplicates rows. No watermark is used: a line dated
months before it lands still counts.
"""
