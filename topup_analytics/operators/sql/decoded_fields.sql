-- Fields as written: a JSON number is cut from the raw text as its literal.
, literal AS (
    SELECT topic, "partition", "offset", is_object,
           CASE WHEN is_object THEN CASE WHEN json_type(value, '$.serviceName') IN ('UBIGINT','BIGINT','DOUBLE','HUGEINT')
                THEN NULLIF(regexp_extract(value, '"serviceName"\s*:\s*(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*[,}]', 1), '') END END AS n1,
           CASE WHEN is_object THEN CASE WHEN json_type(value, '$.bussinessRst') IN ('UBIGINT','BIGINT','DOUBLE','HUGEINT')
                THEN NULLIF(regexp_extract(value, '"bussinessRst"\s*:\s*(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*[,}]', 1), '') END END AS n2,
           CASE WHEN is_object THEN CASE WHEN json_type(value, '$.chargefee') IN ('UBIGINT','BIGINT','DOUBLE','HUGEINT')
                THEN NULLIF(regexp_extract(value, '"chargefee"\s*:\s*(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*[,}]', 1), '') END END AS n3,
           CASE WHEN is_object THEN CASE WHEN json_type(value, '$.provinceCode') IN ('UBIGINT','BIGINT','DOUBLE','HUGEINT')
                THEN NULLIF(regexp_extract(value, '"provinceCode"\s*:\s*(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*[,}]', 1), '') END END AS n4,
           CASE WHEN is_object THEN CASE WHEN json_type(value, '$.orderId') IN ('UBIGINT','BIGINT','DOUBLE','HUGEINT')
                THEN NULLIF(regexp_extract(value, '"orderId"\s*:\s*(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*[,}]', 1), '') END END AS n5,
           CASE WHEN is_object THEN CASE WHEN json_type(value, '$.requestId') IN ('UBIGINT','BIGINT','DOUBLE','HUGEINT')
                THEN NULLIF(regexp_extract(value, '"requestId"\s*:\s*(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*[,}]', 1), '') END END AS n6,
           CASE WHEN is_object THEN CASE WHEN json_type(value, '$.receiveNotifyTime') IN ('UBIGINT','BIGINT','DOUBLE','HUGEINT')
                THEN NULLIF(regexp_extract(value, '"receiveNotifyTime"\s*:\s*(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*[,}]', 1), '') END END AS n7,
           service_name, bussiness_rst, chargefee, province_code, order_id, request_id, receive_notify_time
    FROM fields
),
decoded_fields AS (
    SELECT topic, "partition", "offset", is_object,
       COALESCE(n1, service_name) AS service_name, COALESCE(n2, bussiness_rst) AS bussiness_rst,
       COALESCE(n3, chargefee) AS chargefee, COALESCE(n4, province_code) AS province_code,
       COALESCE(n5, order_id) AS order_id, COALESCE(n6, request_id) AS request_id,
       COALESCE(n7, receive_notify_time) AS receive_notify_time
FROM literal
)
