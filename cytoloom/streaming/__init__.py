"""Structured Streaming jobs that process data incrementally as it arrives.

Each job takes ``(spark, data_dir)``, processes any new files, and returns its result table.
Rerunning with the same ``out_dir`` resumes with exactly-once semantics, even after an
interruption in the middle of a batch.

Rows can arrive weeks late and instrument clocks run ahead, so no job sets a watermark, which
would drop rows. State that grows with the data is stored in Parquet tables, not executor memory.
"""
