"""Operators that prepare a text corpus for training language models.

Operators read ``doc_id`` and ``text``, treating null text as empty. Other columns are ignored
unless explicitly kept, so they never collide with output columns. Texts are never truncated, and
empty input produces empty output. Row-wise operators preserve duplicate rows; operators that
compare rows deduplicate them as in `corpus.deduplicate_by_id`.
"""

import sys

from pyspark import cloudpickle

# Serialize the code with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
