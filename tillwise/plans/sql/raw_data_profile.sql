SELECT * FROM filter_impact POSITIONAL JOIN discount_anomaly_counts POSITIONAL JOIN demographic_coverage
