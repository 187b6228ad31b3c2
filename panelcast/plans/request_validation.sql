-- Checks of every forecast request.
SELECT r.request_id,
       EXISTS (SELECT 1 FROM areas a WHERE a.area_name = r.area_name) AS area_known,
       NOT EXISTS (SELECT 1 FROM areas a WHERE a.area_name = r.area_name)
         AND EXISTS (SELECT 1 FROM areas a WHERE lower(trim(a.area_name)) = lower(trim(r.area_name))) AS area_near,
       EXISTS (SELECT 1 FROM indicators i WHERE i.series_name = r.series_name) AS series_known,
       r.start_period <= r.end_period AS range_ok,
       r.predict_end IS NOT NULL AS has_horizon,
       (SELECT min(o.request_id) FROM requests o
         WHERE o.request_id < r.request_id AND o.area_name = r.area_name AND o.series_name = r.series_name
           AND o.start_period = r.start_period AND o.end_period = r.end_period
           AND o.predict_end IS NOT DISTINCT FROM r.predict_end) AS repeat_of
FROM requests r
