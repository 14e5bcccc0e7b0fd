"""DataFrame operators: feature preparation, statistics, models, metrics and tuning."""
