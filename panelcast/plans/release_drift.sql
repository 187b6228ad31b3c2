-- Values per release and indicator that moved by more than 2 % of the previous release's value.
WITH pr AS (
    SELECT area_name, series_code, period, release, published_at,
           CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value) AS DOUBLE) END AS value,
           row_number() OVER (PARTITION BY area_name, series_code, period, release
                              ORDER BY received_at DESC, obs_id DESC) AS k
    FROM observations
), l AS (
    SELECT *, lag(value) OVER (PARTITION BY area_name, series_code, period ORDER BY published_at, release) AS prev
    FROM pr WHERE k = 1)
SELECT release, series_code, count(*) AS n_compared,
       count(*) FILTER (WHERE abs(value - prev) > 0.02::DOUBLE * abs(prev)) AS n_moved
FROM l WHERE value IS NOT NULL AND prev IS NOT NULL GROUP BY release, series_code
