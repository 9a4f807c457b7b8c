SELECT * EXCLUDE (rfm_score, lifecycle_stage) FROM dim_rfm
