"""escalade: service-request escalation analytics on Apache Spark.

The package turns raw operational exports (dated Avro files, a notes
document collection, an account master, a ticket event stream and batch
job logs) into clean, queryable tables with Spark's DataFrame, SQL and
Structured Streaming APIs.

Modules:

* ``escalade.sources``    - Avro exports, document collections, views, sinks
* ``escalade.functions``  - column functions for dates, times and text
* ``escalade.operators``  - relational building blocks: latest rows,
  enrichment, salting, sketches, hierarchies, log signals
* ``escalade.plans``      - end-to-end batch jobs built from the operators
* ``escalade.streaming``  - broker-record decoding and stateful streams
"""

__version__ = "0.1.0"
