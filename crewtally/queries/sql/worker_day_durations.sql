-- needs: rostered_tickets
WITH per_vehicle AS (
    SELECT business_date, shift_kind, branch, worker_name, worker_id, vehicle, sum(points) AS weight,
           avg(date_sub('minute', opened_at, finish)) AS total,
           avg(date_sub('minute', coalesce(arrived_at, midnight), finish)) AS on_site,
           avg(date_sub('minute', coalesce(dispatched_at, midnight), coalesce(arrived_at, midnight)))
               AS travel,
           avg(date_sub('minute', opened_at, coalesce(dispatched_at, midnight))) AS accept
    FROM rostered_tickets
    GROUP BY ALL
)
SELECT business_date, shift_kind, branch, worker_name, worker_id,
       sum(weight * total) / nullif(sum(weight), 0) AS total_min,
       sum(weight * on_site) / nullif(sum(weight), 0) AS on_site_min,
       sum(weight * travel) / nullif(sum(weight), 0) AS travel_min,
       sum(weight * accept) / nullif(sum(weight), 0) AS accept_min
FROM per_vehicle
GROUP BY ALL
