SELECT * EXCLUDE (moment),
    hour(moment)::INT AS trans_hour,
    minute(moment)::INT AS trans_minute,
    strftime(moment, '%H:%M') AS time_label
FROM (SELECT *, try_strptime(printf('%04d', trans_time), '%H%M') AS moment FROM transaction_data)
