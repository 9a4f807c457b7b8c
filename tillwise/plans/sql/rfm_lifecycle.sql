SELECT * EXCLUDE (f_score, m_score, rfm_score, rfm_segment) FROM dim_rfm
