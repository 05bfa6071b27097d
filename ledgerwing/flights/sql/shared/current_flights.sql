-- The latest report of every identified flight, with decoded clocks.
SELECT * FROM decoded_flights
WHERE flight_date IS NOT NULL AND airline IS NOT NULL
  AND flight_number IS NOT NULL AND origin IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY flight_date, airline, flight_number, origin
    ORDER BY reported_at DESC, dest DESC NULLS LAST,
             sched_dep_time DESC NULLS LAST, sched_arr_time DESC NULLS LAST,
             dep_time DESC NULLS LAST, arr_time DESC NULLS LAST,
             actual_elapsed_time DESC NULLS LAST,
             cancelled DESC NULLS LAST, diverted DESC NULLS LAST
)
