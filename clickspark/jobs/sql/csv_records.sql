-- Every delivered line of both kinds, with its outcome and the text of the needed fields.
WITH lines AS (
    SELECT 'is_attributed' AS own_field, * FROM labelled_csv
    UNION ALL
    SELECT 'click_id', * FROM scoring_csv
), cut AS (
    SELECT *, coalesce(trim(line_text, ' '), '') = '' AS is_blank,
           regexp_extract_all(line_text || ',', '( *"(?:[^"]|"")*" *|[^",]*),', 1) AS cells,
           regexp_full_match(line_text || ',', '(( *"([^"]|"")*" *|[^",]*),)*') AS is_well_formed
    FROM lines
), headers AS (
    SELECT own_field, file_id, line_id AS header_id,
           CASE WHEN is_well_formed
                THEN [regexp_replace(cell, '^"(.*)"$', '\1') FOR cell IN cells] ELSE [] END AS names
    FROM cut
    WHERE NOT is_blank
    QUALIFY line_id = min(line_id) OVER (PARTITION BY own_field, file_id)
), picked AS (
    SELECT *,
           [trim(regexp_replace(trim(cell, ' '), '^"(.*)"$', '\1'), ' ') FOR cell IN cells] AS bare,
           bare[list_position(names, 'ip')] AS ip,
           bare[list_position(names, 'app')] AS app,
           bare[list_position(names, 'device')] AS device,
           bare[list_position(names, 'os')] AS os,
           bare[list_position(names, 'channel')] AS channel,
           bare[list_position(names, 'click_time')] AS click_time,
           bare[list_position(names, own_field)] AS own_value
    FROM cut
    LEFT JOIN headers USING (own_field, file_id)
)
SELECT own_field, line_id, file_id, ip, app, device, os, channel, click_time, own_value,
       CASE WHEN is_blank THEN 'blank'
            WHEN line_id = header_id THEN 'header'
            WHEN NOT list_has_all(names, ['ip', 'app', 'device', 'os', 'channel', 'click_time',
                                          own_field]) THEN 'missing_column'
            WHEN NOT is_well_formed OR len(cells) <> len(names) THEN 'malformed'
            WHEN regexp_full_match(concat_ws(',', ip, app, device, os, channel, own_value),
                                   '[0-9]+(,[0-9]+){5}')
                 AND try_cast(ip AS UINTEGER) + try_cast(own_value AS UINTEGER)::BIGINT
                     + try_cast(app AS USMALLINT) + try_cast(device AS USMALLINT)
                     + try_cast(os AS USMALLINT) + try_cast(channel AS USMALLINT) IS NOT NULL
                 AND (own_field = 'click_id' OR try_cast(own_value AS UINTEGER) <= 1)
                 AND try_cast(click_time AS TIMESTAMP_S)::VARCHAR = click_time
                 AND length(click_time) = 19 THEN 'accepted'
            ELSE 'bad_value' END AS outcome
FROM picked
