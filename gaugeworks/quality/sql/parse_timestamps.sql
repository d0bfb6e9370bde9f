WITH matched AS (
    SELECT batch_id, row_seq, unnest(regexp_extract(
        trim(ts_text, ' ' || chr(9)),
        '^(?:(\d{4})-(\d\d)-(\d\d)|(\d\d?)/(\d\d?)/(\d{4}))'
        || '(?:[T ](\d\d?):(\d\d)(?::(\d\d)(?:\.(\d+))?)?(?:Z|([+-])(\d\d):(\d\d))?)?$',
        ['y1', 'm1', 'd1', 'm2', 'd2', 'y2', 'hh', 'mi', 'ss', 'fraction', 'sign', 'zh', 'zm']
    ))
    FROM staged_readings
), numbers AS (
    SELECT batch_id, row_seq,
        try_cast(nullif(y1 || y2, '0000') || '-' || m1 || m2 || '-' || d1 || d2 AS DATE) AS day,
        ('0' || hh)::BIGINT AS h,
        ('0' || mi)::BIGINT AS m,
        ('0' || ss)::BIGINT AS s,
        rpad(fraction, 6, '0')::BIGINT AS micros,
        ('0' || zm)::BIGINT AS zone_m,
        if(sign = '-', -1, 1) * (('0' || zh)::BIGINT * 60 + zone_m) AS offset_minutes
    FROM matched
), seconds AS (
    SELECT *,
        CASE WHEN h < 24 AND m < 60 AND s < 60 AND zone_m < 60 AND abs(offset_minutes) <= 18 * 60
            THEN day::TIMESTAMP + to_seconds(h * 3600 + m * 60 + s)
        END AS wall_second,
        wall_second - to_minutes(offset_minutes) AS utc_second
    FROM numbers
)
SELECT batch_id, row_seq, utc_second + to_microseconds(micros) AS utc_ts, utc_second, wall_second,
    strftime(utc_second, '%Y-%m') AS month
FROM seconds
