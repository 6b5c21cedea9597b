-- needs: daily_bonus, fortnights
SELECT daily_bonus.*
FROM report
JOIN fortnights ON day = report_date
JOIN daily_bonus ON business_date BETWEEN first_day AND report_date
