SELECT 'dep_time' AS domain, dep_time AS value, NULL::INT AS paired_value FROM flights
UNION SELECT 'arr_time', arr_time, NULL FROM flights
UNION SELECT 'actual_elapsed_time', actual_elapsed_time, NULL FROM flights
UNION SELECT 'clock_pair', arr_time, dep_time FROM flights
