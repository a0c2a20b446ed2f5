-- Records whose service name is exactly the request service, with raw fields.
SELECT topic, "partition", "offset", bussiness_rst, chargefee, province_code, order_id, request_id
FROM decoded_fields WHERE service_name = 'sendRechargeReq'
