-- needs: trips
SELECT DISTINCT worker_id, service_id, started_at, max_speed_kmh, speed >= 120 AS severe
FROM trips JOIN services USING (worker_id)
WHERE speed >= 96 AND service_id IS NOT NULL AND started_at >= dispatched_at
  AND started_at < arrived_at AND started_at < dispatched_at + INTERVAL 2 HOUR
