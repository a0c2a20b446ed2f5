-- Stored daily hashes plus this log's daily totals.
SELECT hash_key, field, value FROM merged WHERE starts_with(hash_key, 'A-')
