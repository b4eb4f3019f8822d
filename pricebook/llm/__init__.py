"""Text preprocessing for language model training: extraction, filtering, deduplication and tokenization.

A *documents* DataFrame has an integer ``doc_id`` and a string ``text``, and may have additional columns with any
name. Reporting functions return only their own output columns. Functions that filter or rewrite documents return
exactly the input columns. Empty input always produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so the code ships with each task and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
