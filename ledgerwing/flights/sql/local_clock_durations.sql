SELECT flight_date, origin, dest, dep_time_f, arr_time_f,
       arr_time_f - dep_time_f AS raw_duration,
       raw_duration + if(raw_duration < 0, 1440, 0) AS true_duration
FROM decoded_flights
WHERE dep_time IS NOT NULL AND arr_time IS NOT NULL
