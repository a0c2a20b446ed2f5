"""Spark-native monitoring of prepaid mobile top-up logs.

The log carries two kinds of JSON messages: *requests* (a top-up being sent) and
*notices* (its outcome).  This package decodes them from a table or a stream,
quarantines the ones that cannot be read, normalises the rest into facts and
computes the monitor's reports (daily totals, minute-of-hour counts, province
failures, top-k rankings, per-minute and per-hour volumes) together with the
counters and consumer positions the monitor keeps.

Layout:

* ``functions``  -- column expressions (JSON fields, compact stamps, fees, labels)
* ``sources``    -- readers for the log, the province file, stored positions and counters
* ``operators``  -- DataFrame -> DataFrame transformations (decode, facts, reports, analyses)
* ``sinks``      -- replay-safe writers (report tables, counters, positions, fact archive)
* ``plans``      -- whole jobs that wire operators and sinks together for one batch
* ``streaming``  -- Structured Streaming runners of those jobs
"""

from topup_analytics.config import MonitorConfig

__all__ = ["MonitorConfig"]
