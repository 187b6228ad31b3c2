-- The five income shares side by side, complete survey years only.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY area_name, series_code, period
        ORDER BY published_at DESC, received_at DESC, obs_id DESC) AS rn
    FROM observations
), cur AS (
    SELECT area_name, series_code, period, series_name,
           CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value) AS DOUBLE) END AS value, release
    FROM ranked WHERE rn = 1
), clean AS (
    SELECT area_name, series_code, period, series_name, value FROM cur WHERE value IS NOT NULL
), q AS (
    SELECT area_name, period,
           max(value) FILTER (WHERE series_code = 'ISH.QNT.1') AS q1,
           max(value) FILTER (WHERE series_code = 'ISH.QNT.2') AS q2,
           max(value) FILTER (WHERE series_code = 'ISH.QNT.3') AS q3,
           max(value) FILTER (WHERE series_code = 'ISH.QNT.4') AS q4,
           max(value) FILTER (WHERE series_code = 'ISH.QNT.5') AS q5
    FROM clean WHERE series_code IN ('ISH.QNT.1', 'ISH.QNT.2', 'ISH.QNT.3', 'ISH.QNT.4', 'ISH.QNT.5')
    GROUP BY area_name, period
), qa AS (
    SELECT * FROM q WHERE q1 IS NOT NULL AND q2 IS NOT NULL AND q3 IS NOT NULL AND q4 IS NOT NULL AND q5 IS NOT NULL
), qs AS (
    SELECT area_name, period,
           sqrt(((q1 - m) ^ 2 + (q2 - m) ^ 2 + (q3 - m) ^ 2 + (q4 - m) ^ 2 + (q5 - m) ^ 2) / 5) / 20 AS sigma
    FROM (SELECT *, (q1 + q2 + q3 + q4 + q5) / 5 AS m FROM qa)
)
SELECT area_name, period, q1, q2, q3, q4, q5 FROM qa
