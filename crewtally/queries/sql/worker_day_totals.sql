-- needs: rostered_tickets
WITH tickets AS (
    SELECT *, if(service_id IS NULL, NULL, {'id': service_id, 'vehicle': vehicle}) AS booking,
           bool_or(vehicle = 'CARRO') OVER (PARTITION BY worker_id, business_date) AS car_day
    FROM rostered_tickets
)
SELECT business_date, shift_kind, branch, worker_name, worker_id,
       if(bool_or(car_day), 'CARRO', 'MOTO') AS vehicle,
       sum(points) AS points, sum(recovery_points) AS recovery_points,
       count(DISTINCT booking) FILTER (swap_done = 1) AS swaps,
       count(DISTINCT booking) FILTER (service_group = 2 AND status = 4) AS cancelled_recoveries,
       count(DISTINCT booking) FILTER (service_group = 1 AND pickup_done = 1) AS support_pickups,
       count(DISTINCT booking) FILTER (service_type IN (5, 29, 35, 36, 53)) AS likely_swaps
FROM tickets
GROUP BY ALL
