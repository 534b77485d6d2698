"""Operators that prepare text, web pages, conversations and embeddings for training language models.

Nothing else in rollbook depends on this package. Its Python code is pickled by value and shipped with each task,
so executors need NumPy, pandas, PyArrow, SentencePiece, xxhash and zstandard installed, but not rollbook.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
