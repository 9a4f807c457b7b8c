SELECT * EXCLUDE (rfm_score, rfm_segment, lifecycle_stage) FROM dim_rfm
