-- needs: ledger_by_report_date
SELECT worker_id, fortnight, kind, amount_lost, days, day
FROM ledger_by_report_date JOIN report USING (report_date)
