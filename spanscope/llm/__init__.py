"""Preparing text corpora for training language models: deduplication, classifiers, mixing and packing.

Tables follow one layout: documents have ``doc_id``, ``text`` and further columns that the
operators carry along or ignore. Functions that run inside Spark's Python workers travel with
the job, so executors need the third-party packages but not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
