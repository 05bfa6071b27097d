SELECT flight_date, origin, dest, origin_tz, dest_tz, actual_elapsed_time,
       signed_duration, flight_duration, signed_diff_minutes, diff_minutes
FROM utc_flights
