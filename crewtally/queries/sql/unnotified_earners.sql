-- needs: worker_day_bonus, eligible_employees
SELECT worker_id,
       CASE WHEN NOT EXISTS (FROM employees WHERE worker_key = worker_id::VARCHAR) THEN 'no_record'
            WHEN EXISTS (FROM employees WHERE worker_key = worker_id::VARCHAR
                         AND role IN ('Auxiliar de rua', 'Agente de Suporte de Rua')) THEN 'not_active'
            ELSE 'wrong_role' END AS reason,
       count(DISTINCT business_date) AS paid_days, max(business_date) AS last_paid_date,
       sum(b.gross_bonus) AS gross_bonus
FROM worker_day_bonus b
WHERE b.gross_bonus > 0 AND NOT EXISTS (FROM eligible_employees WHERE worker_key = worker_id::VARCHAR)
GROUP BY worker_id
