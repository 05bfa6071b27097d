SELECT flight_date, origin, dest, dep_time, arr_time, actual_elapsed_time,
       dep_time_f, arr_time_f, origin_tz, dest_tz, dep_time_utc, arr_time_utc
FROM utc_flights
