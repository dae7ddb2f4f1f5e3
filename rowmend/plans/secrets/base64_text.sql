SELECT record_id, CAST(strlen(notes) AS INTEGER) AS byte_count, to_base64(encode(notes)) AS encoded, notes AS decoded
FROM employee_master
