-- Records whose service name is exactly the notice service, with raw fields.
SELECT topic, "partition", "offset", bussiness_rst, chargefee, province_code, order_id, request_id, receive_notify_time
FROM decoded_fields WHERE service_name = 'reChargeNotifyReq'
