SELECT household_key, coalesce(COLUMNS(* EXCLUDE (household_key)), 'Unknown') FROM hh_demographic
