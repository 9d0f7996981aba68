"""Preparation of text corpora for training language models.

Each module is one operator over a table of documents, conversations or vectors;
``queries`` applies them with production settings to a folder of tables. Nothing else in
the library imports this package.

Functions that run inside Spark tasks travel with the job, so executors need PySpark,
NumPy and PyArrow but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
