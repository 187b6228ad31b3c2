-- One row per parsed bulk line and year cell, cell text kept.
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
), u AS (SELECT file_name, line_no, f, unnest(range(1, 37)) AS i FROM pf)
SELECT file_name, line_no, CAST(1971 + i AS INTEGER) AS period, f[38] AS area_name, f[39] AS series_code,
       f[40] AS series_name, f[i + 1] AS raw_value
FROM u
