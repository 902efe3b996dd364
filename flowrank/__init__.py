"""flowrank: number statistics, feed windows and link-graph centrality on Spark.

The package is a set of plain functions from DataFrame to DataFrame:

* ``flowrank.functions``  column expressions that parse raw text lines;
* ``flowrank.sources``    readers of line tables, text files and the reading feed,
  and the text writers the jobs use;
* ``flowrank.operators``  statistics, sliding windows, graph and vector operators,
  power-iteration centrality and distributed ranking;
* ``flowrank.streaming``  Structured Streaming jobs and their restart-safe sinks;
* ``flowrank.plans``      end-to-end jobs that read a folder of tables and return
  the result DataFrame.
"""

__version__ = "0.1.0"
