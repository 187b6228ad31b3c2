-- Forecast rows with a 95% prediction interval from the last segment's fit.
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
), s AS (SELECT area_name, series_name, period, value FROM clean), i AS (
    SELECT *, row_number() OVER w - 1 AS idx,
           count(*) OVER (PARTITION BY area_name, series_name) AS n,
           abs((lag(value, 2) OVER w - lag(value, 1) OVER w) - (lag(value, 1) OVER w - value)) AS score
    FROM s
    WINDOW w AS (PARTITION BY area_name, series_name ORDER BY period)
), c AS (
    SELECT *, row_number() OVER (PARTITION BY area_name, series_name ORDER BY score DESC NULLS LAST, idx) AS rk FROM i
), b AS (
    SELECT DISTINCT area_name, series_name, 0 AS b, n FROM i
    UNION ALL SELECT area_name, series_name, idx, n FROM c WHERE idx >= 2 AND rk <= 5
    UNION ALL SELECT DISTINCT area_name, series_name, n, n FROM i
), k AS (
    SELECT *, lead(b) OVER (PARTITION BY area_name, series_name ORDER BY b) AS nb FROM b
), kept AS (
    SELECT * FROM k WHERE b = 0 OR b = n OR nb - b >= 3
), seg AS (
    SELECT area_name, series_name, n, b AS start_idx,
           lead(b) OVER (PARTITION BY area_name, series_name ORDER BY b) AS end_idx,
           row_number() OVER (PARTITION BY area_name, series_name ORDER BY b) - 1 AS segment
    FROM kept
), a AS (
    SELECT i.area_name, i.series_name, i.period, i.idx, i.value, seg.segment
    FROM i AS i JOIN seg AS seg ON i.area_name = seg.area_name AND i.series_name = seg.series_name AND i.idx >= seg.start_idx AND i.idx < seg.end_idx
    WHERE seg.start_idx < seg.n
), m AS (
    SELECT area_name, series_name, segment, count(*) AS n, min(period) AS first_period, max(period) AS last_period,
           avg(period::DOUBLE) AS mean_x, avg(value) AS mean_y,
           regr_sxx(value, period::DOUBLE) AS sxx, regr_sxy(value, period::DOUBLE) AS sxy,
           regr_syy(value, period::DOUBLE) AS syy,
           CASE WHEN regr_sxx(value, period::DOUBLE) > 0
                THEN regr_sxy(value, period::DOUBLE) / regr_sxx(value, period::DOUBLE) END AS slope,
           CASE WHEN regr_sxx(value, period::DOUBLE) > 0
                THEN avg(value) - regr_sxy(value, period::DOUBLE) / regr_sxx(value, period::DOUBLE)
                     * avg(period::DOUBLE) END AS intercept
    FROM a GROUP BY area_name, series_name, segment
), last AS (
    SELECT area_name, series_name, max(period) AS p, max(segment) AS segment FROM a GROUP BY area_name, series_name
), lm AS (
    SELECT l.area_name, l.series_name, l.p, l.segment, m.n, m.mean_x, m.sxx, m.slope, m.intercept,
           m.syy - m.slope * m.sxy AS sse,
           CASE WHEN m.n - 2 BETWEEN 1 AND 30 THEN [12.706205, 4.302653, 3.182446, 2.776445, 2.570582, 2.446912, 2.364624, 2.306004, 2.262157, 2.228139, 2.200985, 2.178813, 2.160369, 2.144787, 2.131450, 2.119905, 2.109816, 2.100922, 2.093024, 2.085963, 2.079614, 2.073873, 2.068658, 2.063899, 2.059539, 2.055529, 2.051831, 2.048407, 2.045230, 2.042272][CAST(m.n - 2 AS INTEGER)]
                WHEN m.n - 2 > 30 THEN 1.959964 + 2.3722712787051083 / (m.n - 2) + 2.8224987053284156 / ((m.n - 2) ^ 2) + 2.5558497911596096 / ((m.n - 2) ^ 3) END AS t
    FROM last l JOIN m USING (area_name, series_name, segment)
    WHERE l.p < 2015
), f AS (
    SELECT *, unnest(generate_series(p + 1, 2015)) AS x FROM lm
), e AS (
    SELECT *, intercept + slope * x AS est,
           CASE WHEN n >= 3 AND sxx > 0
                THEN t * sqrt(greatest(sse, 0) / (n - 2) * (1 + 1 / n + (x - mean_x) ^ 2 / sxx)) END AS half
    FROM f
)
SELECT area_name, series_name, CAST(x AS INTEGER) AS period, CAST(segment AS INTEGER) AS segment, est AS estimate,
       est - half AS lower, est + half AS upper, n AS n_fit
FROM e
