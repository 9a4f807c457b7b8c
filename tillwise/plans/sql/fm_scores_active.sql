SELECT * EXCLUDE (f_edges, m_edges),
    if(r_score < 3, 1, 1 + len([edge FOR edge IN f_edges IF edge < frequency]))::INT AS f_score,
    if(r_score < 3, 1, 1 + len([edge FOR edge IN m_edges IF edge < monetary * 100]))::INT AS m_score
FROM (
    SELECT *,
        quantile_cont(frequency, [0.25, 0.5, 0.75]) FILTER (r_score >= 3) OVER () AS f_edges,
        quantile_cont((monetary * 100)::BIGINT, [0.25, 0.5, 0.75]) FILTER (r_score >= 3) OVER () AS m_edges
    FROM recency_score
)
