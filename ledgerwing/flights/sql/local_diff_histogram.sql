SELECT signed_diff_minutes AS diff_minutes, count(*) AS num_flights FROM local_flights GROUP BY ALL
