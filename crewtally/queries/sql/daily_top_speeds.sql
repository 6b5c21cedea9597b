-- needs: trips
SELECT worker_id, trip_date, max(speed) AS top_speed_kmh,
       max(if(speed >= 96, 1, 0)) AS speeding, max(if(speed >= 120, 1, 0)) AS severe_speeding,
       min(started_at) FILTER (speed >= 96) AS first_speeding_at
FROM trips
GROUP BY ALL
