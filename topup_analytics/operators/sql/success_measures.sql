-- Success flag, success amount and success latency of every valid message.
SELECT topic, "partition", "offset", kind, ok, amount, latency_ms FROM accepted
