-- needs: daily_bonus, eligible_employees, clock_flags
SELECT b.*, coalesce(c.clock_late, 0) AS clock_late, coalesce(c.clock_early, 0) AS clock_early,
       employee_id, email, full_name, role,
       strftime(business_date, '%d/%m/%Y') AS day_text,
       if(speeding = 1, 'Sim', 'Não') AS speeding_text,
       if(c.clock_late = 1, 'Sim', 'Não') AS late_text,
       if(c.clock_early = 1, 'Sim', 'Não') AS early_text,
       string_split(full_name, ' ')[1] AS first_name
FROM daily_bonus b
JOIN report ON business_date = report_date
JOIN eligible_employees e ON e.worker_key = b.worker_id::VARCHAR
LEFT JOIN clock_flags c ON c.worker_id = b.worker_id AND c.shift_date = b.business_date
WHERE points > 0
