"""Batch jobs, grouped by the table they maintain.

A job takes ``(spark, data_dir)`` and returns a DataFrame. It handles only table I/O; its logic lives in a
separate DataFrame transformation in the same module, which can be reused on tables stored elsewhere.
Jobs that persist tables also take an ``output_dir``, and rerunning one with the same directory resumes
from the tables stored there.

A ``.sql`` file named after a job holds the equivalent DuckDB query, which the tests use as a reference.
"""
