WITH documents_sent AS (
    SELECT DISTINCT message_id, queue_name, if(json_valid(body), body, NULL) AS doc
    FROM queue_messages
), typed AS (
    SELECT message_id, queue_name,
        [
            if(json_type(doc, path) = 'VARCHAR', json_extract_string(doc, path), NULL)
            FOR path IN ['$.job_id', '$.tenant', '$.file_path', '$.filename']
        ] AS texts,
        [
            if(json_type(doc, path) LIKE '%BIGINT', try_cast(doc ->> path AS BIGINT), NULL)
            FOR path IN [
                '$.records_processed', '$.records_healthy', '$.records_outlier',
                '$.records_spike', '$.records_frozen', '$.records_duplicate'
            ]
        ] AS counts
    FROM documents_sent
), judged AS (
    SELECT message_id,
        CASE WHEN starts_with(queue_name, 'upload.') AND list_count(texts[1:3]) = 3 THEN 'notice'
            WHEN queue_name = 'quality.events' AND list_count(texts[1:2]) + list_count(counts) = 8
                THEN 'quality'
            ELSE 'bad'
        END AS kind,
        if(kind <> 'bad', texts, NULL) AS t,
        if(kind = 'quality', counts, NULL) AS c
    FROM typed
)
SELECT message_id, kind, t[1] AS job_id, t[2] AS tenant,
    if(kind = 'notice', t[3], NULL) AS file_path, t[4] AS filename,
    c[1] AS records_processed, c[2] AS records_healthy, c[3] AS records_outlier,
    c[4] AS records_spike, c[5] AS records_frozen, c[6] AS records_duplicate
FROM judged
