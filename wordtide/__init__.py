"""Text and trend analytics on Spark: word counts, annotation and trending terms.

Package layers, from lowest to highest:

* ``functions``: column expressions for text, time and JSON.
* ``scaling``: skew-tolerant joins, rankings, pair counts and graph algorithms.
* ``operators``: the analytics, implemented as DataFrame transformations.
* ``learning``: trained taggers, classifiers and topic models.
* ``sources``: text files, topics and schema-validated tables.
* ``jobs`` and ``streaming``: batch and streaming jobs from a source to a sink.
* ``plans``: predefined queries over a directory of Parquet tables.
"""

__version__ = "0.1.0"
