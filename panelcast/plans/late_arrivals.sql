-- Records that arrived after a newer release of the same value.
WITH r AS (SELECT DISTINCT obs_id, area_name, series_code, period, release, published_at, received_at FROM observations),
nw AS (
    SELECT r.obs_id, arg_max(s.release, s.published_at) AS newer_release
    FROM r JOIN r AS s ON s.area_name = r.area_name AND s.series_code = r.series_code AND s.period = r.period
     AND s.published_at > r.published_at AND s.received_at < r.received_at
    GROUP BY r.obs_id)
SELECT r.obs_id, r.area_name, r.series_code, r.period, r.release, r.received_at, nw.newer_release
FROM r JOIN nw USING (obs_id)
