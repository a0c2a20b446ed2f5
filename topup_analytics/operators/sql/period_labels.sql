-- Minute and hour labels and counter keys of every valid message.
SELECT topic, "partition", "offset",
       req_date || '-' || req_hour || '-' || req_minute AS minute_label,
       req_date || '-' || req_hour AS hour_label,
       'A-' || req_date AS daily_key, 'B-' || req_date AS minute_key, 'total-' || req_minute AS minute_field
FROM accepted
