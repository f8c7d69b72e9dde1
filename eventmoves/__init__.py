"""eventmoves: price moves around dated events, as Spark DataFrame jobs.

The library measures how a stock's closing price moved in the weeks before
and after each earnings release (or any other dated event), for any number
of symbols in one lazy DataFrame plan.  It is organised as:

* ``functions`` - column expressions (symbol clean-up, strict date and number
  parsing) and plain date arithmetic for parameters;
* ``sources`` - readers, raw-feed clean-up, landed-file parsers, CSV report
  sink, stored layouts and appended tables;
* ``operators`` - DataFrame to DataFrame building blocks (filters, event
  window joins, move searches, grouping, screens);
* ``plans`` - end-to-end jobs that read the tables of a data folder;
* ``streaming`` - Structured Streaming versions of the ingest and report jobs.
"""

__version__ = "0.1.0"
