-- Distinct trips that have a worker and a start; speed is null where the reading is NaN.
SELECT DISTINCT *, started_at::DATE AS trip_date,
       if(isnan(max_speed_kmh), NULL, max_speed_kmh) AS speed
FROM telemetry
WHERE worker_id IS NOT NULL AND started_at IS NOT NULL
