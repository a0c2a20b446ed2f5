-- Every record once, with arrival time and raw value.
SELECT topic, "partition", "offset", ingest_ts, value FROM records
