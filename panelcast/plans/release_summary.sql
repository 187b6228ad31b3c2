-- Volume, repeats, unreadable values and arrival window of every release.
SELECT release, count(*) AS n_rows, count(DISTINCT obs_id) AS n_records,
       count(DISTINCT obs_id) FILTER (WHERE value IS NULL OR NOT regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS n_missing,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM observations GROUP BY release
