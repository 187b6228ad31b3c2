-- Every record that beat all records received up to its arrival, until the next such record of its key.
WITH rec AS (SELECT DISTINCT ON (obs_id) * FROM observations
), ever AS (
    SELECT * FROM rec r WHERE NOT EXISTS (
        SELECT 1 FROM rec o
        WHERE o.area_name = r.area_name AND o.series_code = r.series_code AND o.period = r.period
          AND o.received_at <= r.received_at
          AND (o.published_at > r.published_at
               OR (o.published_at = r.published_at AND o.received_at = r.received_at AND o.obs_id > r.obs_id))))
SELECT area_name, series_code, period, series_name,
       CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value) AS DOUBLE) END AS value,
       release, received_at AS known_from,
       lead(received_at) OVER (PARTITION BY area_name, series_code, period ORDER BY received_at) AS known_to
FROM ever
