WITH visits AS (
    SELECT worker_id, service_id, min(t.arrived_at) AS arrived_at, max(t.completed_at) AS completed_at
    FROM services t
    WHERE status IN (3, 4, 5) AND t.arrived_at < t.completed_at
    GROUP BY ALL
)
SELECT v.worker_id, v.service_id, v.arrived_at, v.completed_at, count(*) AS overlap_count
FROM visits v
JOIN visits other
  ON other.worker_id = v.worker_id AND other.service_id <> v.service_id
 AND other.arrived_at < v.completed_at AND v.arrived_at < other.completed_at
GROUP BY ALL
