-- Stored minute-of-hour hashes plus this log's minute-of-hour counts.
SELECT hash_key, field, value FROM merged WHERE starts_with(hash_key, 'B-')
