-- Final daily and minute-of-hour counters: stored values plus all increments of this log.
SELECT hash_key, field, value FROM merged WHERE starts_with(hash_key, 'A-') OR starts_with(hash_key, 'B-')
