SELECT flight_date, count(*) AS n_reports,
       count(*) FILTER (reported_at::DATE - flight_date > 2) AS n_late
FROM (SELECT DISTINCT * FROM flights)
GROUP BY flight_date
