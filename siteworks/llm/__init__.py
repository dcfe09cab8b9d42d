"""Operators that turn raw web text into training data, and their jobs.

Each module holds one operator as functions over DataFrames; ``queries`` runs
them over the tables of a folder. Apart from the sharding table and the quality
rules, which are plain SQL expressions, the per-document work runs on Arrow
batches inside Spark tasks.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Functions of this package travel inside the jobs that use them, so executors
# need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
