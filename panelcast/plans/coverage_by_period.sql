-- Areas with and without a usable value per indicator and year.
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
SELECT series_code, period, count(value) AS n_areas, count(*) - count(value) AS n_missing
FROM cur GROUP BY series_code, period
