-- Start-time keys of every notice or request with a requestId of 12 or more characters.
SELECT topic, "partition", "offset", substr(request_id, 1, 8) AS req_date,
       substr(request_id, 9, 2) AS req_hour, substr(request_id, 11, 2) AS req_minute
FROM judged WHERE kind IS NOT NULL AND length(request_id) >= 12
