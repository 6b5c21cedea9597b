-- needs: trips
WITH starts AS (
    SELECT worker_id, started_at, max(speed) AS speed,
           lag(started_at) OVER (PARTITION BY worker_id ORDER BY started_at) AS previous
    FROM trips
    GROUP BY worker_id, started_at
), grouped AS (
    SELECT *, max(if(started_at <= previous + INTERVAL 120 MINUTE, NULL, started_at))
                  OVER (PARTITION BY worker_id ORDER BY started_at) AS first_trip_at
    FROM starts
)
SELECT worker_id, first_trip_at, max(started_at) AS last_trip_at, count(*) AS trips,
       max(speed) AS top_speed_kmh
FROM grouped
GROUP BY ALL
