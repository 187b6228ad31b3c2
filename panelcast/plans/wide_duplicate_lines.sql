-- Bulk CSV data lines that occur more than once.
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
), r AS (
    SELECT line, count(*) OVER (PARTITION BY line) AS copies,
           row_number() OVER (PARTITION BY line ORDER BY file_name, line_no) AS k, file_name, line_no
    FROM dl)
SELECT line, copies, file_name AS first_file, line_no AS first_line_no FROM r WHERE copies > 1 AND k = 1
