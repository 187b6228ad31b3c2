-- Length, span, gaps and panel keys of every series.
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
)
SELECT area_name, series_name, count(value) AS n_obs,
       min(period) FILTER (WHERE value IS NOT NULL) AS first_period,
       max(period) FILTER (WHERE value IS NOT NULL) AS last_period,
       max(period) FILTER (WHERE value IS NOT NULL) - min(period) FILTER (WHERE value IS NOT NULL) + 1 - count(value) AS gaps,
       count(*) AS n_keys
FROM cur GROUP BY area_name, series_name HAVING count(value) > 0
