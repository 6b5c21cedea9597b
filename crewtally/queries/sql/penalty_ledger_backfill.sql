-- needs: ledger_by_report_date, fortnights
SELECT * EXCLUDE (report_date)
FROM ledger_by_report_date
WHERE report_date IN (SELECT last_day FROM fortnights)
