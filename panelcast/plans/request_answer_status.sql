-- One status per request, with the rows answered.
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
), rs AS (
    SELECT r.request_id, c.period, c.value FROM requests r
    JOIN clean c ON c.area_name = r.area_name AND c.series_name = r.series_name
     AND c.period BETWEEN r.start_period AND r.end_period
), i AS (
    SELECT *, row_number() OVER w - 1 AS idx,
           count(*) OVER (PARTITION BY request_id) AS n,
           abs((lag(value, 2) OVER w - lag(value, 1) OVER w) - (lag(value, 1) OVER w - value)) AS score
    FROM rs
    WINDOW w AS (PARTITION BY request_id ORDER BY period)
), c AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC NULLS LAST, idx) AS rk FROM i
), b AS (
    SELECT DISTINCT request_id, 0 AS b, n FROM i
    UNION ALL SELECT request_id, idx, n FROM c WHERE idx >= 2 AND rk <= 5
    UNION ALL SELECT DISTINCT request_id, n, n FROM i
), k AS (
    SELECT *, lead(b) OVER (PARTITION BY request_id ORDER BY b) AS nb FROM b
), kept AS (
    SELECT * FROM k WHERE b = 0 OR b = n OR nb - b >= 3
), seg AS (
    SELECT request_id, n, b AS start_idx,
           lead(b) OVER (PARTITION BY request_id ORDER BY b) AS end_idx,
           row_number() OVER (PARTITION BY request_id ORDER BY b) - 1 AS segment
    FROM kept
), a AS (
    SELECT i.request_id, i.period, i.idx, i.value, seg.segment
    FROM i AS i JOIN seg AS seg ON i.request_id = seg.request_id AND i.idx >= seg.start_idx AND i.idx < seg.end_idx
    WHERE seg.start_idx < seg.n
), m AS (
    SELECT request_id, segment, count(*) AS n, min(period) AS first_period, max(period) AS last_period,
           avg(period::DOUBLE) AS mean_x, avg(value) AS mean_y,
           regr_sxx(value, period::DOUBLE) AS sxx, regr_sxy(value, period::DOUBLE) AS sxy,
           regr_syy(value, period::DOUBLE) AS syy,
           CASE WHEN regr_sxx(value, period::DOUBLE) > 0
                THEN regr_sxy(value, period::DOUBLE) / regr_sxx(value, period::DOUBLE) END AS slope,
           CASE WHEN regr_sxx(value, period::DOUBLE) > 0
                THEN avg(value) - regr_sxy(value, period::DOUBLE) / regr_sxx(value, period::DOUBLE)
                     * avg(period::DOUBLE) END AS intercept
    FROM a GROUP BY request_id, segment
), last AS (
    SELECT request_id, max(period) AS p, max(segment) AS segment FROM a GROUP BY request_id
), rl AS (
    SELECT l.*, r.predict_end FROM last l JOIN requests r USING (request_id)
), fc AS (
    SELECT request_id, segment, unnest(generate_series(p + 1, predict_end)) AS t FROM rl
    WHERE predict_end IS NOT NULL AND p < predict_end
), ans AS (
    SELECT request_id, count(*) AS n_history FROM a GROUP BY request_id
), fcn AS (
    SELECT request_id, count(*) AS n_forecast FROM fc GROUP BY request_id
), v AS (
    SELECT r.request_id,
           EXISTS (SELECT 1 FROM areas x WHERE x.area_name = r.area_name) AS area_known,
           NOT EXISTS (SELECT 1 FROM areas x WHERE x.area_name = r.area_name)
             AND EXISTS (SELECT 1 FROM areas x WHERE lower(trim(x.area_name)) = lower(trim(r.area_name))) AS area_near,
           EXISTS (SELECT 1 FROM indicators i WHERE i.series_name = r.series_name) AS series_known,
           r.start_period <= r.end_period AS range_ok,
           r.predict_end IS NOT NULL AS has_horizon,
           (SELECT min(o.request_id) FROM requests o
             WHERE o.request_id < r.request_id AND o.area_name = r.area_name AND o.series_name = r.series_name
               AND o.start_period = r.start_period AND o.end_period = r.end_period
               AND o.predict_end IS NOT DISTINCT FROM r.predict_end) AS repeat_of
    FROM requests r
)
SELECT v.request_id,
       CASE WHEN NOT v.range_ok THEN 'reversed_range' WHEN NOT v.area_known THEN 'unknown_area'
            WHEN NOT v.series_known THEN 'unknown_series' WHEN COALESCE(ans.n_history, 0) = 0 THEN 'no_data'
            ELSE 'answered' END AS status,
       COALESCE(ans.n_history, 0) AS n_history, COALESCE(fcn.n_forecast, 0) AS n_forecast,
       v.area_near, v.has_horizon, v.repeat_of
FROM v LEFT JOIN ans USING (request_id) LEFT JOIN fcn USING (request_id)
