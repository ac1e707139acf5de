-- Per chosen key, the change of sex, education and age-band shares from 2026-03-10 to 2026-03-17.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST,
               sex DESC NULLS LAST, age DESC NULLS LAST, education DESC NULLS LAST, phone DESC NULLS LAST) AS rn
        FROM user_profile) WHERE rn = 1
), mem AS (
    SELECT DISTINCT dt, group_key, user_id FROM membership
    WHERE dt IN ('20260310', '20260317') AND group_key IN ('4102', '4200', '4217')
), pairs AS (
    SELECT m.dt, m.group_key, c.sex, c.education,
           CASE WHEN c.age >= 0 AND c.age < 120 THEN CAST(CAST(floor(c.age / 10) * 10 AS INTEGER) AS VARCHAR) END AS age_band
    FROM mem m JOIN cur c ON m.user_id = c.user_id
), counts AS (
    SELECT dt, group_key, 'sex' AS attribute, sex AS value, count(*) AS cnt FROM pairs GROUP BY dt, group_key, sex
    UNION ALL SELECT dt, group_key, 'education', education, count(*) FROM pairs GROUP BY dt, group_key, education
    UNION ALL SELECT dt, group_key, 'age_band', age_band, count(*) FROM pairs GROUP BY dt, group_key, age_band
), totals AS (SELECT dt, group_key, count(*) AS n FROM pairs GROUP BY dt, group_key),
shares AS (
    SELECT c.dt, c.group_key, c.attribute, c.value, c.cnt / t.n AS share
    FROM counts c JOIN totals t ON c.dt = t.dt AND c.group_key = t.group_key
), b AS (SELECT * FROM shares WHERE dt = '20260310'), a AS (SELECT * FROM shares WHERE dt = '20260317')
SELECT coalesce(b.group_key, a.group_key) AS group_key, coalesce(b.attribute, a.attribute) AS attribute,
       coalesce(b.value, a.value) AS value, coalesce(b.share, 0.0) AS share_before,
       coalesce(a.share, 0.0) AS share_after, coalesce(a.share, 0.0) - coalesce(b.share, 0.0) AS change
FROM b FULL OUTER JOIN a
  ON b.group_key = a.group_key AND b.attribute = a.attribute AND b.value IS NOT DISTINCT FROM a.value
