-- Values that a release changed against the key's previous release.
WITH pr AS (
    SELECT area_name, series_code, period, release, published_at,
           CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value) AS DOUBLE) END AS value,
           row_number() OVER (PARTITION BY area_name, series_code, period, release
                              ORDER BY received_at DESC, obs_id DESC) AS k
    FROM observations
), one AS (SELECT * FROM pr WHERE k = 1
), l AS (
    SELECT *, lag(release) OVER w AS prev_release, lag(value) OVER w AS prev_value
    FROM one WINDOW w AS (PARTITION BY area_name, series_code, period ORDER BY published_at))
SELECT area_name, series_code, period, release, prev_release, prev_value, value
FROM l WHERE prev_release IS NOT NULL AND value IS DISTINCT FROM prev_value
