"""tessera: university, rating, registration and text analytics as Spark DataFrame jobs.

Every operator takes and returns DataFrames and is built from Spark's own
functions, so Catalyst plans it and it runs unchanged on a laptop or a cluster.

Layout
------
- ``tessera.operators``  DataFrame -> DataFrame operators (university, ratings,
  enrolment, text, rating feed, integrity).
- ``tessera.sources``    readers and writers (CSV, SQL dumps, JDBC, JSON, text
  corpus, rating topic).
- ``tessera.functions``  column-expression helpers shared by operators.
- ``tessera.streaming``  Structured Streaming sinks and jobs.
- ``tessera.plans``      whole jobs that read a folder of tables and run operators.
"""

__version__ = "0.1.0"
