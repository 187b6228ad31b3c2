-- Segmented trend of every series held in the bulk files, to 2015.
WITH dl AS (
    SELECT file_name, line_no,
           CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
    FROM wide_lines WHERE line_no > 1
), fl AS (
    SELECT *, regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*)){39}') AS valid FROM dl
), pf AS (
    SELECT file_name, line_no, line,
           list_transform(regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"|[^,"]*))', 1),
                          lambda x: CASE WHEN left(x, 1) = '"' THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
    FROM fl WHERE valid
), firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line ORDER BY file_name, line_no) AS k FROM pf) WHERE k = 1
), u AS (SELECT file_name, line_no, f, unnest(range(1, 37)) AS i FROM firsts
), lp AS (
    SELECT file_name, line_no, f[38] AS area_name, f[39] AS series_code, f[40] AS series_name,
           CAST(1971 + i AS INTEGER) AS period, f[i + 1] AS raw_value FROM u
), ingested AS (
    SELECT file_name, line_no, area_name, series_code, series_name, period,
           CASE WHEN regexp_full_match(trim(raw_value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(raw_value) AS DOUBLE) END AS value FROM lp
), ws AS (
    SELECT area_name, series_name, period, value FROM (
        SELECT *, row_number() OVER (PARTITION BY area_name, series_name, period ORDER BY file_name, line_no) AS k
        FROM ingested WHERE value IS NOT NULL) WHERE k = 1
), i AS (
    SELECT *, row_number() OVER w - 1 AS idx,
           count(*) OVER (PARTITION BY area_name, series_name) AS n,
           abs((lag(value, 2) OVER w - lag(value, 1) OVER w) - (lag(value, 1) OVER w - value)) AS score
    FROM ws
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
), fc AS (
    SELECT area_name, series_name, segment, unnest(generate_series(p + 1, 2015)) AS t
    FROM last WHERE p < 2015
), tr AS (
    SELECT a.area_name, a.series_name, a.period, 'history' AS kind, a.segment, a.value AS observed,
           m.intercept + m.slope * a.period AS estimate
    FROM a AS a JOIN m AS m USING (area_name, series_name, segment)
    UNION ALL
    SELECT f.area_name, f.series_name, CAST(f.t AS INTEGER) AS period, 'forecast' AS kind, f.segment, NULL AS observed,
           m.intercept + m.slope * f.t AS estimate
    FROM fc AS f JOIN m AS m USING (area_name, series_name, segment)
)
SELECT area_name, series_name, period, kind, CAST(segment AS INTEGER) AS segment, observed, estimate FROM tr
