SELECT rfm_segment,
    m_score,
    concat(
        if(count(DISTINCT r_score) = 1, min(r_score), NULL),
        if(count(DISTINCT f_score) = 1, min(f_score), NULL),
        m_score
    ) AS rfm_score_display
FROM dim_rfm
GROUP BY rfm_segment, m_score
