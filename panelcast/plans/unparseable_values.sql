-- Distinct records whose value text is present but not a number.
SELECT DISTINCT obs_id, area_name, series_code, period, release, value FROM observations
WHERE value IS NOT NULL AND NOT regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
