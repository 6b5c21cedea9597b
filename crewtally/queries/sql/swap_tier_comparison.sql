-- needs: priced_days
WITH repriced AS (
    SELECT *, (target_bonus + extra_bonus) * CASE
               WHEN policy = 'flat' OR NOT by_car THEN 1
               WHEN ratio < 0.15 THEN 2.5
               WHEN ratio < 0.30 THEN 2
               WHEN ratio < 0.40 AND policy = 'four_tiers' THEN 1.5
               ELSE 1 END AS bonus
    FROM priced_days, (VALUES ('current'), ('four_tiers'), ('flat')) AS policies(policy)
)
SELECT policy, fortnight, sum(bonus) AS cost, sum(bonus) - sum(gross_bonus) AS cost_change,
       count(*) FILTER (bonus <> gross_bonus) AS changed_rows,
       count(DISTINCT worker_id) FILTER (bonus <> gross_bonus) AS changed_workers
FROM repriced
GROUP BY ALL
