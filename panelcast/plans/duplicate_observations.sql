-- Records delivered more than once.
SELECT obs_id, count(*) AS copies FROM observations GROUP BY obs_id HAVING count(*) > 1
