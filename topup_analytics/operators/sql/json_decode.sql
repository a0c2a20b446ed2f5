-- Every record: whether it is a JSON object, and its seven fields as written.
SELECT * FROM decoded_fields
