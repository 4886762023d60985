"""DataFrame operators grouped by stage: cleaning, profiling, economics, time series, features, model, marts and dashboard measures."""
