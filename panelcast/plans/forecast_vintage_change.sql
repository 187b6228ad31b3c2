-- Trend forecast at 2015 from the panel known on 2007-06-30 against today's.
WITH n_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY area_name, series_code, period
        ORDER BY published_at DESC, received_at DESC, obs_id DESC) AS rn
    FROM observations
), n_cur AS (
    SELECT area_name, series_code, period, series_name,
           CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value) AS DOUBLE) END AS value, release
    FROM n_ranked WHERE rn = 1
), n_clean AS (
    SELECT area_name, series_code, period, series_name, value FROM n_cur WHERE value IS NOT NULL
), n_s AS (SELECT area_name, series_name, period, value FROM n_clean),
n_i AS (
    SELECT *, row_number() OVER w - 1 AS idx,
           count(*) OVER (PARTITION BY area_name, series_name) AS n,
           abs((lag(value, 2) OVER w - lag(value, 1) OVER w) - (lag(value, 1) OVER w - value)) AS score
    FROM n_s
    WINDOW w AS (PARTITION BY area_name, series_name ORDER BY period)
), n_c AS (
    SELECT *, row_number() OVER (PARTITION BY area_name, series_name ORDER BY score DESC NULLS LAST, idx) AS rk FROM n_i
), n_b AS (
    SELECT DISTINCT area_name, series_name, 0 AS b, n FROM n_i
    UNION ALL SELECT area_name, series_name, idx, n FROM n_c WHERE idx >= 2 AND rk <= 5
    UNION ALL SELECT DISTINCT area_name, series_name, n, n FROM n_i
), n_k AS (
    SELECT *, lead(b) OVER (PARTITION BY area_name, series_name ORDER BY b) AS nb FROM n_b
), n_kept AS (
    SELECT * FROM n_k WHERE b = 0 OR b = n OR nb - b >= 3
), n_seg AS (
    SELECT area_name, series_name, n, b AS start_idx,
           lead(b) OVER (PARTITION BY area_name, series_name ORDER BY b) AS end_idx,
           row_number() OVER (PARTITION BY area_name, series_name ORDER BY b) - 1 AS segment
    FROM n_kept
), n_a AS (
    SELECT i.area_name, i.series_name, i.period, i.idx, i.value, seg.segment
    FROM n_i AS i JOIN n_seg AS seg ON i.area_name = seg.area_name AND i.series_name = seg.series_name AND i.idx >= seg.start_idx AND i.idx < seg.end_idx
    WHERE seg.start_idx < seg.n
), n_m AS (
    SELECT area_name, series_name, segment, count(*) AS n, min(period) AS first_period, max(period) AS last_period,
           avg(period::DOUBLE) AS mean_x, avg(value) AS mean_y,
           regr_sxx(value, period::DOUBLE) AS sxx, regr_sxy(value, period::DOUBLE) AS sxy,
           regr_syy(value, period::DOUBLE) AS syy,
           CASE WHEN regr_sxx(value, period::DOUBLE) > 0
                THEN regr_sxy(value, period::DOUBLE) / regr_sxx(value, period::DOUBLE) END AS slope,
           CASE WHEN regr_sxx(value, period::DOUBLE) > 0
                THEN avg(value) - regr_sxy(value, period::DOUBLE) / regr_sxx(value, period::DOUBLE)
                     * avg(period::DOUBLE) END AS intercept
    FROM n_a GROUP BY area_name, series_name, segment
), n_last AS (
    SELECT area_name, series_name, max(period) AS p, max(segment) AS segment FROM n_a GROUP BY area_name, series_name
), n_ls AS (
    SELECT l.area_name, l.series_name, l.p AS last_period, m.slope, m.intercept,
           (SELECT count(*) FROM n_a a WHERE a.area_name = l.area_name AND a.series_name = l.series_name) AS n_obs
    FROM n_last l JOIN n_m m USING (area_name, series_name, segment)
),
t_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY area_name, series_code, period
        ORDER BY published_at DESC, received_at DESC, obs_id DESC) AS rn
    FROM (SELECT * FROM observations WHERE received_at <= TIMESTAMP '2007-06-30 00:00:00')
), t_cur AS (
    SELECT area_name, series_code, period, series_name,
           CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value) AS DOUBLE) END AS value, release
    FROM t_ranked WHERE rn = 1
), t_clean AS (
    SELECT area_name, series_code, period, series_name, value FROM t_cur WHERE value IS NOT NULL
), t_s AS (SELECT area_name, series_name, period, value FROM t_clean),
t_i AS (
    SELECT *, row_number() OVER w - 1 AS idx,
           count(*) OVER (PARTITION BY area_name, series_name) AS n,
           abs((lag(value, 2) OVER w - lag(value, 1) OVER w) - (lag(value, 1) OVER w - value)) AS score
    FROM t_s
    WINDOW w AS (PARTITION BY area_name, series_name ORDER BY period)
), t_c AS (
    SELECT *, row_number() OVER (PARTITION BY area_name, series_name ORDER BY score DESC NULLS LAST, idx) AS rk FROM t_i
), t_b AS (
    SELECT DISTINCT area_name, series_name, 0 AS b, n FROM t_i
    UNION ALL SELECT area_name, series_name, idx, n FROM t_c WHERE idx >= 2 AND rk <= 5
    UNION ALL SELECT DISTINCT area_name, series_name, n, n FROM t_i
), t_k AS (
    SELECT *, lead(b) OVER (PARTITION BY area_name, series_name ORDER BY b) AS nb FROM t_b
), t_kept AS (
    SELECT * FROM t_k WHERE b = 0 OR b = n OR nb - b >= 3
), t_seg AS (
    SELECT area_name, series_name, n, b AS start_idx,
           lead(b) OVER (PARTITION BY area_name, series_name ORDER BY b) AS end_idx,
           row_number() OVER (PARTITION BY area_name, series_name ORDER BY b) - 1 AS segment
    FROM t_kept
), t_a AS (
    SELECT i.area_name, i.series_name, i.period, i.idx, i.value, seg.segment
    FROM t_i AS i JOIN t_seg AS seg ON i.area_name = seg.area_name AND i.series_name = seg.series_name AND i.idx >= seg.start_idx AND i.idx < seg.end_idx
    WHERE seg.start_idx < seg.n
), t_m AS (
    SELECT area_name, series_name, segment, count(*) AS n, min(period) AS first_period, max(period) AS last_period,
           avg(period::DOUBLE) AS mean_x, avg(value) AS mean_y,
           regr_sxx(value, period::DOUBLE) AS sxx, regr_sxy(value, period::DOUBLE) AS sxy,
           regr_syy(value, period::DOUBLE) AS syy,
           CASE WHEN regr_sxx(value, period::DOUBLE) > 0
                THEN regr_sxy(value, period::DOUBLE) / regr_sxx(value, period::DOUBLE) END AS slope,
           CASE WHEN regr_sxx(value, period::DOUBLE) > 0
                THEN avg(value) - regr_sxy(value, period::DOUBLE) / regr_sxx(value, period::DOUBLE)
                     * avg(period::DOUBLE) END AS intercept
    FROM t_a GROUP BY area_name, series_name, segment
), t_last AS (
    SELECT area_name, series_name, max(period) AS p, max(segment) AS segment FROM t_a GROUP BY area_name, series_name
), t_ls AS (
    SELECT l.area_name, l.series_name, l.p AS last_period, m.slope, m.intercept,
           (SELECT count(*) FROM t_a a WHERE a.area_name = l.area_name AND a.series_name = l.series_name) AS n_obs
    FROM t_last l JOIN t_m m USING (area_name, series_name, segment)
)
SELECT n.area_name, n.series_name, t.n_obs AS n_obs_then, n.n_obs AS n_obs_now,
       CASE WHEN t.last_period < 2015 THEN t.intercept + t.slope * 2015 END AS forecast_then,
       CASE WHEN n.last_period < 2015 THEN n.intercept + n.slope * 2015 END AS forecast_now,
       (CASE WHEN n.last_period < 2015 THEN n.intercept + n.slope * 2015 END)
         - (CASE WHEN t.last_period < 2015 THEN t.intercept + t.slope * 2015 END) AS change
FROM n_ls n JOIN t_ls t USING (area_name, series_name)
