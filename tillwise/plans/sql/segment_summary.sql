SELECT rfm_segment, lifecycle_stage, households, avg_recency FROM segment_scorecard
