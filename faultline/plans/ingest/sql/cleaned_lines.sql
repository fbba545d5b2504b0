-- The log lines that aren't blank, under both cleanings.
WITH spelled AS (
    SELECT *,
        regexp_extract(log_date, '(\d{4})-(\d\d?)-(\d\d?)(?:[ T](\d\d?):(\d\d?):(\d\d?))?',
                       ['y', 'm', 'd', 'h', 'i', 's']) AS dashed,
        regexp_extract(regexp_replace(log_date, '\D', '', 'g'),
                       '^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$',
                       ['y', 'm', 'd', 'h', 'i', 's']) AS compact
    FROM {{log_fields}}
), timed AS (
    SELECT *, list_transform([dashed, compact], lambda t:
        CASE WHEN t.y > '0000' AND lpad(t.h, 2, '0') < '24' AND lpad(t.i, 2, '0') < '60'
                  AND lpad(t.s, 2, '0') < '60'
        THEN try_strptime(concat_ws(' ', t.y, t.m, t.d, lpad(t.h, 2, '0'), lpad(t.i, 2, '0'),
                                    lpad(t.s, 2, '0')), '%Y %m %d %H %M %S') END) AS times
    FROM spelled
)
SELECT file_id, line_no, received_at, line_text,
    coalesce(times[1], times[2]) AS log_date,
    regexp_replace(sensor_id, '[^0-9+-]', '', 'g') AS sensor_id,
    try_cast(regexp_extract(temperature, '[+-]?\d*\.?\d+') AS DOUBLE) AS temperature,
    try_cast(regexp_extract(vibration, '[+-]?\d*\.?\d+') AS DOUBLE) AS vibration,
    translate(trim(error, ' '), 'aeginorw', 'AEGINORW') AS level,
    times[2] AS scrubbed_date,
    regexp_replace(timed.temperature, '[^0-9+-]', '', 'g') AS scrubbed_temperature,
    regexp_replace(timed.vibration, '[^0-9+-]', '', 'g') AS scrubbed_vibration
FROM timed
