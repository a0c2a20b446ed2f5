-- The six report tables of one batch, summarised.
SELECT name AS table_name, row_count, CAST(measure_total AS BIGINT) AS measure_total, amount_total FROM report_totals
