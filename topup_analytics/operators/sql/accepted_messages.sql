-- Shared steps of the plain-SQL statements (DuckDB): distinct records, decoded
-- fields, classification with the first broken rule, valid messages as facts,
-- and the province dimension.  Query bodies follow this WITH list.
WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", ingest_ts, value
    FROM topup_log
),
decoded AS (
    SELECT topic, "partition", "offset", ingest_ts, value,
           COALESCE(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_object
    FROM records
),
fields AS (
    SELECT *,
           CASE WHEN is_object THEN json_extract_string(value, '$.serviceName') END AS service_name,
           CASE WHEN is_object THEN json_extract_string(value, '$.bussinessRst') END AS bussiness_rst,
           CASE WHEN is_object THEN json_extract_string(value, '$.chargefee') END AS chargefee,
           CASE WHEN is_object THEN json_extract_string(value, '$.provinceCode') END AS province_code,
           CASE WHEN is_object THEN json_extract_string(value, '$.orderId') END AS order_id,
           CASE WHEN is_object THEN json_extract_string(value, '$.requestId') END AS request_id,
           CASE WHEN is_object THEN json_extract_string(value, '$.receiveNotifyTime') END AS receive_notify_time
    FROM decoded
),
classified AS (
    SELECT *,
           CASE WHEN service_name = 'reChargeNotifyReq' THEN 'notice'
                WHEN service_name = 'sendRechargeReq' THEN 'request' END AS kind,
           CASE WHEN regexp_full_match(chargefee, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(chargefee AS DECIMAL(18,2)) END AS fee,
           CASE WHEN regexp_full_match(substr(request_id, 1, 17), '[0-9]{17}')
                THEN try_strptime(substr(request_id, 1, 17), '%Y%m%d%H%M%S%g') END AS start_ts,
           CASE WHEN regexp_full_match(substr(receive_notify_time, 1, 17), '[0-9]{17}')
                THEN try_strptime(substr(receive_notify_time, 1, 17), '%Y%m%d%H%M%S%g') END AS end_ts
    FROM fields
),
judged AS (
    SELECT *,
           CASE WHEN NOT is_object THEN 'bad_json'
                WHEN service_name IS NULL THEN 'missing_service'
                WHEN kind IS NULL THEN NULL
                WHEN fee IS NULL THEN 'bad_fee'
                WHEN request_id IS NULL OR length(request_id) < 12 THEN 'bad_request_id'
                WHEN kind = 'notice' AND (start_ts IS NULL OR end_ts IS NULL) THEN 'bad_timestamp'
                WHEN bussiness_rst IS NULL THEN 'missing_result' END AS reason
    FROM classified
),
accepted AS (
    SELECT topic, "partition", "offset", ingest_ts, kind,
           substr(request_id, 1, 8) AS req_date,
           substr(request_id, 9, 2) AS req_hour,
           substr(request_id, 11, 2) AS req_minute,
           province_code, order_id, bussiness_rst AS result_code, start_ts,
           CASE WHEN bussiness_rst = '0000' THEN 1 ELSE 0 END AS ok,
           CAST(CASE WHEN bussiness_rst = '0000' THEN fee ELSE 0 END AS DECIMAL(18,2)) AS amount,
           CASE WHEN kind = 'notice' THEN
                CASE WHEN bussiness_rst = '0000' THEN epoch_ms(end_ts) - epoch_ms(start_ts) ELSE 0 END
           END AS latency_ms
    FROM judged
    WHERE kind IS NOT NULL AND reason IS NULL
),
notices AS (SELECT * FROM accepted WHERE kind = 'notice'),
requests AS (SELECT * FROM accepted WHERE kind = 'request'),
dim_lines AS (
    SELECT line_no,
           regexp_extract(line, '^([^ ]*) ', 1) AS province_code,
           regexp_replace(regexp_extract(line, '^[^ ]* (.*)$', 1), '\s+$', '') AS province
    FROM province_lines
),
dim AS (
    SELECT province_code, arg_max(province, line_no) AS province
    FROM dim_lines
    WHERE province_code <> '' AND province <> ''
    GROUP BY province_code
)
