"""Preparation of text corpora for language-model training.

Each module is one operator over a table of documents (``doc_id``, ``text`` and
any further columns).  :mod:`eventide.llm.jobs` applies them to a whole
``documents`` table; the top-level ``corpus_pipeline`` chains several of them.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors are sent along whole, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
