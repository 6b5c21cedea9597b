-- needs: daily_bonus
SELECT DISTINCT branch, headcount, sla_share, recovery_rate
FROM daily_bonus JOIN report ON business_date = report_date
WHERE headcount >= 4
