"""dimweave: dimensional modelling and activity analytics as Spark DataFrame jobs.

The package turns fact and event tables into cumulative snapshots, type-2
slowly changing dimensions, activity date lists and bitmasks, lifecycle
states and multi-grain summaries, with deduplication, reconciliation and key
checks alongside.

Layout:

* ``functions``  -- Column expressions (time validation, quality bands, bitmasks).
* ``operators``  -- generic ``DataFrame -> DataFrame`` building blocks.
* ``sources``    -- table schemas, readers, period-partitioned writers.
* ``plans``      -- the operators bound to the film, web and basketball tables.
* ``streaming``  -- Structured Streaming versions of the activity jobs.
"""

__version__ = "0.1.0"
