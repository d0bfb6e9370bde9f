SELECT upload_id, first(upload_id) OVER copies AS first_upload_id,
    row_number() OVER copies AS copy_no,
    octet_length(content) AS n_bytes, file_name = first(file_name) OVER copies AS same_name
FROM uploads
WHERE tenant IS NOT NULL AND octet_length(content) > 0
WINDOW copies AS (PARTITION BY tenant, content ORDER BY upload_id)
QUALIFY copy_no > 1
