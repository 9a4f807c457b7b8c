SELECT * EXCLUDE (rfm_segment, lifecycle_stage) FROM dim_rfm
