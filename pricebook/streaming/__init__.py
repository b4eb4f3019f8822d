"""Incremental jobs built on Structured Streaming.

Each job processes the input files added since its last run and then stops, so it can run on any schedule.
Checkpoints and tables are stored under ``output_dir``; an interrupted run resumes without losing or
duplicating rows. ``files_per_batch`` limits the micro-batch size. Results do not depend on micro-batch
boundaries or arrival order, and late data is never dropped.
"""
