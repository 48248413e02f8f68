"""runnel: batch and stream analytics written as PySpark DataFrame jobs.

The package is organised by role:

* ``functions`` - column expressions (tokenising, strict parsing, record formatting, time).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (joins, aggregates, layout,
  windows, running state, late-data handling, lookups, per-task user functions).
* ``sources`` / ``sinks`` - file, collection, message-log, database and key/value I/O.
* ``streaming`` - Structured Streaming jobs: replayable sources, replay-safe sinks,
  resumable state.
* ``plans`` - the named jobs of the project, each a function of ``(spark, folder)`` that
  reads the project's tables from ``folder`` and returns its result DataFrame.
"""

__version__ = "0.1.0"
