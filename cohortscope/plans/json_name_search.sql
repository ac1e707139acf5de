-- 'Name: ' followed by each record's text name that starts with 王.
WITH r AS (
    SELECT value, trim(value, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM people_raw
), v AS (
    SELECT *, CASE WHEN json_valid(t) THEN t END AS jt FROM r
), p AS (
    SELECT *, coalesce(starts_with(jt, '{') AND ends_with(jt, '}') AND json_type(jt) = 'OBJECT', false)
              AS is_record FROM v
), g AS (
    SELECT *, CASE WHEN is_record THEN jt END AS rt FROM p
), f AS (
    SELECT *,
           CASE WHEN is_record THEN json_type(rt, '$.id') END AS id_type,
           CASE WHEN is_record THEN json_extract_string(rt, '$.id') END AS id_text,
           CASE WHEN is_record THEN json_type(rt, '$.name') END AS name_type,
           CASE WHEN is_record THEN json_extract_string(rt, '$.name') END AS name,
           CASE WHEN is_record THEN json_extract_string(rt, '$.address.city') END AS city,
           CASE WHEN is_record THEN json_extract_string(rt, '$.address.state') END AS state
    FROM g
), recs AS (
    SELECT *, CASE WHEN id_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(id_text AS BIGINT)
                   WHEN id_type = 'VARCHAR' AND regexp_full_match(id_text, '[0-9]+') THEN TRY_CAST(id_text AS BIGINT)
              END AS id
    FROM f
)
SELECT 'Name: ' || name AS text FROM recs WHERE is_record AND name_type = 'VARCHAR' AND starts_with(name, '王')
