-- Each distinct ordered-report row with a report day, once.
SELECT DISTINCT * FROM ordered_report WHERE start_date IS NOT NULL
