"""reachkit: distinct-user reach for site views on Spark.

The library counts unique users per batch and cumulatively, for any set of
audience segments and their overlaps, exactly or with mergeable HyperLogLog
sketches. It builds, stores and probes Bloom filters so that events that carry
only a user id can still be assigned to segments, and it runs the same
transforms over landed tables and over Structured Streaming micro-batches.

Sub-packages:

* ``sources``   - declared schemas and readers for tables, message streams and CSV exports
* ``functions`` - column expressions (time buckets, audiences, line parsing, Bloom positions)
* ``operators`` - DataFrame-to-DataFrame building blocks
* ``plans``     - named jobs that read a data folder and return a result DataFrame
* ``streaming`` - micro-batch jobs with durable state, resumable from a checkpoint
"""

__version__ = "0.1.0"
