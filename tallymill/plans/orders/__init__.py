"""Order lateness labeling, reporting and prediction."""
