"""Statistical and ML models. Feature engineering and fitting run in Spark; only small aggregates are collected."""
