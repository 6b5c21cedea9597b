WITH keys AS (
    SELECT 'services' AS source, service_id::VARCHAR AS id FROM services
    UNION ALL SELECT 'shifts', worker_id || '/' || shift_date FROM shifts
    UNION ALL SELECT 'employees', worker_key FROM employees
    UNION ALL SELECT 'branch_plan', branch FROM branch_plan
), counts AS (
    SELECT name, count(source) AS total, count(id) AS complete, count(DISTINCT id) AS different
    FROM (VALUES ('services'), ('shifts'), ('employees'), ('branch_plan')) AS keyed(name)
    LEFT JOIN keys ON source = name
    GROUP BY name
)
SELECT name AS source, 'null_key' AS check_name, total - complete AS bad_rows, total AS total_rows
FROM counts
UNION ALL
SELECT name, 'repeated_key', complete - different, total FROM counts
UNION ALL
SELECT 'services', 'missing_time', count(*) FILTER (
    status IN (3, 4, 5) AND list_count([opened_at, dispatched_at, arrived_at, completed_at]) < 4
), count(*) FROM services
UNION ALL
SELECT 'services', 'time_order', count(*) FILTER (
    dispatched_at < opened_at OR arrived_at < opened_at OR completed_at < opened_at
    OR arrived_at < dispatched_at OR completed_at < dispatched_at OR completed_at < arrived_at
), count(*) FROM services
UNION ALL
SELECT 'shifts', 'unplanned_branch',
       (SELECT count(branch) FROM shifts ANTI JOIN branch_plan USING (branch)), count(*) FROM shifts
UNION ALL
SELECT 'telemetry', 'bad_speed', count(*) FILTER (
    max_speed_kmh IS NULL OR isnan(max_speed_kmh) OR max_speed_kmh < 0 OR max_speed_kmh > 250
), count(*) FROM telemetry
