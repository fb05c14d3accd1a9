"""sonara: similarity search, evaluation and segmentation of a music catalog on Spark.

The library is a set of DataFrame-in, DataFrame-out operators grouped by job:

* ``sources``   - reading the catalog, feature, media, log and request tables; sinks.
* ``functions`` - column expressions: file-safe keys, file stems, vector distances.
* ``operators`` - catalog building, search space, top-k search, evaluation,
  k-means, PCA, ingest bookkeeping and audio descriptors.
* ``plans``     - whole jobs that read a folder of tables and return a result.
* ``streaming`` - the incremental ingest and the search-log answering streams.
"""

__version__ = "0.1.0"
