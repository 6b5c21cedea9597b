WITH types AS (
    SELECT service_type, count(DISTINCT service_id) AS tickets,
           count(DISTINCT service_id) FILTER (swap_done = 1) AS swaps
    FROM services
    WHERE status IN (3, 4, 5) AND service_id IS NOT NULL AND service_type IS NOT NULL
    GROUP BY ALL
)
SELECT *, swaps / tickets AS swap_rate,
       swap_rate / nullif(sum(swaps) OVER () / sum(tickets) OVER (), 0) AS lift,
       service_type IN (5, 29, 35, 36, 53) AS listed
FROM types
