"""Helpers for temporarily overriding the shared Spark session's configuration."""

from contextlib import contextmanager


@contextmanager
def changed_settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
