"""Text corpus preprocessing for language model training.

* ``warc``: reading and writing web archives as tables of payload chunks.
* ``quality``: a nearest-neighbour quality classifier in a latent semantic space.
* ``katz``: an n-gram language model with Katz backoff, stored in bucketed tables.
* ``line_runs``, ``substrings``: deduplicating line runs and long passages, keeping the first copy.
* ``jaccard``, ``embeddings``: near-duplicate clustering by word shingles and by embeddings.
* ``decontamination``: detecting benchmark questions, even with changed numbers, names and units.
* ``chat``: rendering conversations of typed parts as training texts with loss masks.
* ``packing``: token-budget batching within length buckets chosen to minimize padding.
* ``queries``: running each of these on a directory of Parquet tables.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
