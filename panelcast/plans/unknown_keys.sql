-- Observation keys missing from the register or the catalog.
SELECT 'area' AS kind, o.area_name AS key_text, count(*) AS n_rows FROM observations o
WHERE o.area_name NOT IN (SELECT area_name FROM areas WHERE area_name IS NOT NULL) GROUP BY o.area_name
UNION ALL
SELECT 'series', o.series_code, count(*) FROM observations o
WHERE o.series_code NOT IN (SELECT series_code FROM indicators) GROUP BY o.series_code
UNION ALL
SELECT 'name', o.series_code || ' | ' || o.series_name, count(*) FROM observations o
JOIN indicators i ON i.series_code = o.series_code
WHERE o.series_name IS DISTINCT FROM i.series_name GROUP BY o.series_code, o.series_name
