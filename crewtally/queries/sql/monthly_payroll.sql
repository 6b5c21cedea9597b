-- needs: fortnight_payout, eligible_employees
WITH months AS (
    SELECT worker_id, fortnight[:7] AS month,
           sum(if(fortnight LIKE '%Q1', payout, 0)) AS first_half,
           sum(if(fortnight LIKE '%Q2', payout, 0)) AS second_half
    FROM fortnight_payout GROUP BY ALL HAVING max(payout) > 0
)
SELECT worker_id, month, first_half, second_half, round(first_half + second_half, 2) AS amount,
       count(DISTINCT e.employee_id) AS payees,
       CASE payees WHEN 0 THEN 'no_payee' WHEN 1 THEN 'payable' ELSE 'several_payees' END AS status,
       if(payees = 1, max(e.employee_id), NULL) AS employee_id
FROM months LEFT JOIN eligible_employees e ON e.worker_key = worker_id::VARCHAR
GROUP BY worker_id, month, first_half, second_half
