"""Training data preparation for language models: filter, deduplicate, scrub, pack and shard text.

Operators take a DataFrame with a `text` column (and `doc_id`, where documented) and return a
DataFrame. Other columns pass through regardless of name, except that an output column overwrites
an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
