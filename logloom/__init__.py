"""logloom: log, clickstream and order analytics as Spark DataFrame jobs.

The package is layered:

* ``functions``  - column expressions (field splitting, number parsing,
  address arithmetic, time parsing) that stay inside Spark's JVM codegen;
* ``sources``    - readers and writers at the edges (tables, text folders,
  delimited files, JDBC, message-bus records, landed events, counters);
* ``operators``  - DataFrame -> DataFrame transforms for each domain;
* ``plans``      - named queries that read input tables and compose operators;
* ``streaming``  - the same transforms run as Structured Streaming queries.
"""

__version__ = "0.1.0"
