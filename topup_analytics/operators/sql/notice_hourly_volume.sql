-- Per start date and hour: successful notices and their amount.
SELECT req_date, req_hour, sum(ok) AS success_count, CAST(sum(amount) AS DECIMAL(28,2)) AS success_amount
FROM notices GROUP BY req_date, req_hour
