-- Bulk CSV data lines that are not forty well-formed fields.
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
)
SELECT file_name, line_no, line FROM fl WHERE NOT valid
