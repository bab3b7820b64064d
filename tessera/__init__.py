"""tessera: text, wide-column, stream and graph analytics on Spark DataFrames.

The library is a set of plain functions over DataFrames:

* ``tessera.sources``   readers and writers (tables, text files, cells, topics, reports)
* ``tessera.functions`` column expressions (tokens, integer cells, payload numbers, hashing)
* ``tessera.operators`` relational building blocks (word counts, cell scans, graph
  operators, shortest routes, greedy walks, running means)
* ``tessera.streaming`` Structured Streaming jobs with checkpointed state
* ``tessera.plans``     ready-made queries over a folder of Parquet tables, one function
  of ``(spark, data_dir)`` per query
"""

__version__ = "0.1.0"
