SELECT count(*) AS num_flights FROM utc_flights WHERE arr_time_utc < dep_time_utc
