WITH named AS (
    SELECT *, lower(regexp_extract(file_name, '[^/](\.[^./]+)$', 1)) AS extension FROM uploads
)
SELECT upload_id, job_id, extension,
    CASE WHEN segment IS NULL THEN 'unknown_tenant'
        WHEN NOT list_contains(extensions, extension) THEN 'bad_extension'
        WHEN size_bytes > 209715200 THEN 'too_large'
        ELSE 'accepted'
    END AS verdict,
    segment
FROM named LEFT JOIN tenant_profiles USING (tenant)
