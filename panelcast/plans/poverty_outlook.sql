-- Last modelled against last projected headcount of every area.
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
), inc AS (
    SELECT area_name, period, value AS income FROM clean WHERE series_code = 'NNI.PCAP.KN'
), kb AS (
    SELECT t.area_name, t.period, max(k.period) AS t0
    FROM inc t LEFT JOIN qs k ON k.area_name = t.area_name AND k.period <= t.period
    GROUP BY t.area_name, t.period
), ka AS (
    SELECT t.area_name, t.period, min(k.period) AS t1
    FROM inc t LEFT JOIN qs k ON k.area_name = t.area_name AND k.period >= t.period
    GROUP BY t.area_name, t.period
), sig AS (
    SELECT kb.area_name, kb.period,
           CASE WHEN kb.t0 IS NULL THEN s1.sigma
                WHEN ka.t1 IS NULL OR ka.t1 = kb.t0 THEN s0.sigma
                ELSE s0.sigma + (s1.sigma - s0.sigma) * (kb.period - kb.t0) / (ka.t1 - kb.t0) END AS sigma
    FROM kb JOIN ka USING (area_name, period)
    LEFT JOIN qs s0 ON s0.area_name = kb.area_name AND s0.period = kb.t0
    LEFT JOIN qs s1 ON s1.area_name = ka.area_name AND s1.period = ka.t1
), lastinc AS (
    SELECT area_name, max(period) AS p FROM inc GROUP BY area_name
), sigf AS (
    SELECT l.area_name, CAST(unnest(generate_series(l.p + 1, 2025)) AS INTEGER) AS period, s.sigma
    FROM lastinc l JOIN sig s ON s.area_name = l.area_name AND s.period = l.p
    WHERE l.p < 2025
), isr AS (SELECT area_name, period, income AS value FROM inc),
p_i AS (
    SELECT *, row_number() OVER w - 1 AS idx,
           count(*) OVER (PARTITION BY area_name) AS n,
           abs((lag(value, 2) OVER w - lag(value, 1) OVER w) - (lag(value, 1) OVER w - value)) AS score
    FROM isr
    WINDOW w AS (PARTITION BY area_name ORDER BY period)
), p_c AS (
    SELECT *, row_number() OVER (PARTITION BY area_name ORDER BY score DESC NULLS LAST, idx) AS rk FROM p_i
), p_b AS (
    SELECT DISTINCT area_name, 0 AS b, n FROM p_i
    UNION ALL SELECT area_name, idx, n FROM p_c WHERE idx >= 2 AND rk <= 5
    UNION ALL SELECT DISTINCT area_name, n, n FROM p_i
), p_k AS (
    SELECT *, lead(b) OVER (PARTITION BY area_name ORDER BY b) AS nb FROM p_b
), p_kept AS (
    SELECT * FROM p_k WHERE b = 0 OR b = n OR nb - b >= 2
), p_seg AS (
    SELECT area_name, n, b AS start_idx,
           lead(b) OVER (PARTITION BY area_name ORDER BY b) AS end_idx,
           row_number() OVER (PARTITION BY area_name ORDER BY b) - 1 AS segment
    FROM p_kept
), p_a AS (
    SELECT i.area_name, i.period, i.idx, i.value, seg.segment
    FROM p_i AS i JOIN p_seg AS seg ON i.area_name = seg.area_name AND i.idx >= seg.start_idx AND i.idx < seg.end_idx
    WHERE seg.start_idx < seg.n
), p_m AS (
    SELECT area_name, segment, count(*) AS n, min(period) AS first_period, max(period) AS last_period,
           avg(period::DOUBLE) AS mean_x, avg(value) AS mean_y,
           regr_sxx(value, period::DOUBLE) AS sxx, regr_sxy(value, period::DOUBLE) AS sxy,
           regr_syy(value, period::DOUBLE) AS syy,
           CASE WHEN regr_sxx(value, period::DOUBLE) > 0
                THEN regr_sxy(value, period::DOUBLE) / regr_sxx(value, period::DOUBLE) END AS slope,
           CASE WHEN regr_sxx(value, period::DOUBLE) > 0
                THEN avg(value) - regr_sxy(value, period::DOUBLE) / regr_sxx(value, period::DOUBLE)
                     * avg(period::DOUBLE) END AS intercept
    FROM p_a GROUP BY area_name, segment
), p_last AS (
    SELECT area_name, max(period) AS p, max(segment) AS segment FROM p_a GROUP BY area_name
), p_fc AS (
    SELECT area_name, segment, unnest(generate_series(p + 1, 2025)) AS t
    FROM p_last WHERE p < 2025
), p_tr AS (
    SELECT a.area_name, a.period, 'history' AS kind, a.segment, a.value AS observed,
           m.intercept + m.slope * a.period AS estimate
    FROM p_a AS a JOIN p_m AS m USING (area_name, segment)
    UNION ALL
    SELECT f.area_name, CAST(f.t AS INTEGER) AS period, 'forecast' AS kind, f.segment, NULL AS observed,
           m.intercept + m.slope * f.t AS estimate
    FROM p_fc AS f JOIN p_m AS m USING (area_name, segment)
), pv AS (
    SELECT t.area_name, t.period, t.kind,
           CASE WHEN t.kind = 'history' THEN t.observed ELSE t.estimate END AS income,
           COALESCE(h.sigma, f.sigma) AS sigma
    FROM p_tr t
    LEFT JOIN sig h ON t.kind = 'history' AND h.area_name = t.area_name AND h.period = t.period
    LEFT JOIN sigf f ON t.kind = 'forecast' AND f.area_name = t.area_name AND f.period = t.period
), pscored AS (SELECT *, CASE WHEN income > 0 AND sigma IS NOT NULL AND sigma <> 0 THEN ln(730 / income) / sigma - sigma / 2 + sigma * sigma END AS score FROM pv
), pf AS (
    SELECT area_name, period, kind, income, sigma, CASE WHEN score IS NOT NULL THEN 50 * (1 + sign(score) * sqrt(1 - exp(-2 * score * score / pi()))) END AS headcount_pct FROM pscored
), r AS (
    SELECT *, row_number() OVER (PARTITION BY area_name, kind ORDER BY period DESC) AS k FROM pf
), h AS (
    SELECT area_name, period AS last_history_period, headcount_pct AS last_history_headcount
    FROM r WHERE kind = 'history' AND k = 1
), f AS (
    SELECT area_name, period AS horizon_period, headcount_pct AS horizon_headcount
    FROM r WHERE kind = 'forecast' AND k = 1
)
SELECT h.area_name, h.last_history_period, h.last_history_headcount, f.horizon_period, f.horizon_headcount,
       f.horizon_headcount - h.last_history_headcount AS change_pp
FROM h LEFT JOIN f USING (area_name)
