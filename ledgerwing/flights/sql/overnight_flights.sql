SELECT flight_date, origin, dest, dep_time_f, arr_time_f,
       arr_time_f - dep_time_f AS overnight, overnight + 1440 AS actual_duration
FROM decoded_flights
WHERE overnight < 0
