WITH sorted AS (
    SELECT if(grouping(service_type) = 1, 'all', 'type') AS scope, service_type, count(*) AS tickets,
           list_sort(list(date_sub('minute', opened_at, completed_at))) AS minutes
    FROM services WHERE status = 3 AND opened_at <= completed_at
    GROUP BY ROLLUP (service_type)
)
SELECT scope, service_type, tickets, minutes[(50 * tickets + 99) // 100] AS p50_min,
       minutes[(90 * tickets + 99) // 100] AS p90_min, minutes[(99 * tickets + 99) // 100] AS p99_min
FROM sorted
WHERE tickets > 0
