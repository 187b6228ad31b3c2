-- Every well-formed bulk CSV data line split into its forty fields.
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
SELECT file_name, line_no, f[1] AS f0, f[2] AS f1, f[3] AS f2, f[4] AS f3, f[5] AS f4, f[6] AS f5, f[7] AS f6, f[8] AS f7, f[9] AS f8, f[10] AS f9, f[11] AS f10, f[12] AS f11, f[13] AS f12, f[14] AS f13, f[15] AS f14, f[16] AS f15, f[17] AS f16, f[18] AS f17, f[19] AS f18, f[20] AS f19, f[21] AS f20, f[22] AS f21, f[23] AS f22, f[24] AS f23, f[25] AS f24, f[26] AS f25, f[27] AS f26, f[28] AS f27, f[29] AS f28, f[30] AS f29, f[31] AS f30, f[32] AS f31, f[33] AS f32, f[34] AS f33, f[35] AS f34, f[36] AS f35, f[37] AS f36, f[38] AS f37, f[39] AS f38, f[40] AS f39 FROM pf
