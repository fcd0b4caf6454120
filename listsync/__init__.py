"""listsync: watchlist synchronisation and payment-screening investigation on Spark.

The package keeps maintained sanctions lists in step with a vendor feed
(select, enrich, reconcile, number, audit) and answers investigation
questions over payment messages and their screening results.  Everything is
expressed as DataFrame transformations, so Catalyst plans the work and the
cluster scales it.

Layout
------
``sources``    declared table schemas, readers, run settings, staging checks
               and the versioned list store (sinks).
``functions``  column expressions (text keys, dates, codes).
``operators``  reusable DataFrame operators (filters, first-per-key,
               concatenation, OR joins, consecutive ids, the snapshot merge,
               audit images, connected components).
``plans``      the jobs: main and ownership syncs, investigations, reports.
``streaming``  Structured Streaming versions of the message and screening jobs.
"""

__version__ = "0.1.0"
