"""Prepare text corpora for language-model training: scoring, filtering, deduplication, mixing and sharding.

Every operator takes a DataFrame of documents with an integer `doc_id` and a string `text`. Unless its
docstring says otherwise:

- null text is treated as an empty string, and text is never truncated;
- each input row produces one output row, even if it is a duplicate or its id is null;
- other columns pass through, except that a result column replaces an input column of the same name;
- an empty input produces an empty DataFrame with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialize the few NumPy helpers with the tasks that call them, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
