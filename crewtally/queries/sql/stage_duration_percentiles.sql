WITH spans AS (
    SELECT branch, unnest(['accept', 'travel', 'on_site', 'total']) AS stage,
           unnest([opened_at, dispatched_at, arrived_at, opened_at]) AS began,
           unnest([dispatched_at, arrived_at, completed_at, completed_at]) AS ended
    FROM services WHERE status = 3 AND branch IS NOT NULL
), sorted AS (
    SELECT branch, stage, count(*) AS tickets,
           list_sort(list(date_sub('minute', began, ended))) AS minutes
    FROM spans WHERE began <= ended
    GROUP BY ALL
)
SELECT branch, stage, tickets, minutes[(50 * tickets + 99) // 100] AS p50_min,
       minutes[(90 * tickets + 99) // 100] AS p90_min, minutes[(99 * tickets + 99) // 100] AS p99_min
FROM sorted
