-- needs: trips
SELECT fast.*, service_id, dispatched_at,
       date_sub('minute', dispatched_at, started_at) AS minutes_since_dispatch
FROM (
    SELECT worker_id, started_at, max(speed) AS max_speed_kmh FROM trips WHERE speed >= 96 GROUP BY ALL
) fast
LEFT JOIN (FROM services WHERE service_id IS NOT NULL) t
  ON t.worker_id = fast.worker_id AND dispatched_at <= started_at
QUALIFY row_number() OVER (
    PARTITION BY fast.worker_id, started_at ORDER BY dispatched_at DESC, service_id
) = 1
