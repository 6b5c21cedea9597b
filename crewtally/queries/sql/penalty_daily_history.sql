-- needs: ledger_by_report_date
SELECT worker_id, report_date, fortnight,
       bool_or(kind = 'Falta' AND amount_lost > 0) AS lost_fortnight,
       sum(if(kind = 'Falta', amount_lost, 0)) AS absence_loss,
       sum(if(kind = 'Atraso', amount_lost, 0)) AS lateness_loss
FROM ledger_by_report_date
GROUP BY ALL
