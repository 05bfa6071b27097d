SELECT diff_minutes, count(*) AS num_flights FROM utc_flights GROUP BY ALL
