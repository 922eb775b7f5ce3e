WITH digits AS (
    SELECT line_id,
           [CASE WHEN regexp_full_match(field, '[0-9]+') THEN field END
            FOR field IN [ip, app, device, os, channel, own_value]] AS fields
    FROM {{csv_records}}
    WHERE own_field = 'is_attributed' AND outcome IN ('accepted', 'bad_value')
)
SELECT line_id,
       try_cast(fields[1] AS UINTEGER)::BIGINT AS ip,
       try_cast(fields[2] AS USMALLINT)::INT AS app,
       try_cast(fields[3] AS USMALLINT)::INT AS device,
       try_cast(fields[4] AS USMALLINT)::INT AS os,
       try_cast(fields[5] AS USMALLINT)::INT AS channel,
       CASE try_cast(fields[6] AS INT) WHEN 0 THEN 0 WHEN 1 THEN 1 END AS is_attributed
FROM digits
