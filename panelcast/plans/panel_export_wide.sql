-- The current panel in the wide layout, one column per year.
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
SELECT c.area_name, c.series_code, COALESCE(i.series_name, max(c.series_name)) AS series_name,
       max(c.value) FILTER (WHERE c.period = 1972) AS y1972,
       max(c.value) FILTER (WHERE c.period = 1973) AS y1973,
       max(c.value) FILTER (WHERE c.period = 1974) AS y1974,
       max(c.value) FILTER (WHERE c.period = 1975) AS y1975,
       max(c.value) FILTER (WHERE c.period = 1976) AS y1976,
       max(c.value) FILTER (WHERE c.period = 1977) AS y1977,
       max(c.value) FILTER (WHERE c.period = 1978) AS y1978,
       max(c.value) FILTER (WHERE c.period = 1979) AS y1979,
       max(c.value) FILTER (WHERE c.period = 1980) AS y1980,
       max(c.value) FILTER (WHERE c.period = 1981) AS y1981,
       max(c.value) FILTER (WHERE c.period = 1982) AS y1982,
       max(c.value) FILTER (WHERE c.period = 1983) AS y1983,
       max(c.value) FILTER (WHERE c.period = 1984) AS y1984,
       max(c.value) FILTER (WHERE c.period = 1985) AS y1985,
       max(c.value) FILTER (WHERE c.period = 1986) AS y1986,
       max(c.value) FILTER (WHERE c.period = 1987) AS y1987,
       max(c.value) FILTER (WHERE c.period = 1988) AS y1988,
       max(c.value) FILTER (WHERE c.period = 1989) AS y1989,
       max(c.value) FILTER (WHERE c.period = 1990) AS y1990,
       max(c.value) FILTER (WHERE c.period = 1991) AS y1991,
       max(c.value) FILTER (WHERE c.period = 1992) AS y1992,
       max(c.value) FILTER (WHERE c.period = 1993) AS y1993,
       max(c.value) FILTER (WHERE c.period = 1994) AS y1994,
       max(c.value) FILTER (WHERE c.period = 1995) AS y1995,
       max(c.value) FILTER (WHERE c.period = 1996) AS y1996,
       max(c.value) FILTER (WHERE c.period = 1997) AS y1997,
       max(c.value) FILTER (WHERE c.period = 1998) AS y1998,
       max(c.value) FILTER (WHERE c.period = 1999) AS y1999,
       max(c.value) FILTER (WHERE c.period = 2000) AS y2000,
       max(c.value) FILTER (WHERE c.period = 2001) AS y2001,
       max(c.value) FILTER (WHERE c.period = 2002) AS y2002,
       max(c.value) FILTER (WHERE c.period = 2003) AS y2003,
       max(c.value) FILTER (WHERE c.period = 2004) AS y2004,
       max(c.value) FILTER (WHERE c.period = 2005) AS y2005,
       max(c.value) FILTER (WHERE c.period = 2006) AS y2006,
       max(c.value) FILTER (WHERE c.period = 2007) AS y2007
FROM cur c LEFT JOIN indicators i ON i.series_code = c.series_code
GROUP BY c.area_name, c.series_code, i.series_name
