"""DataFrame operators: keyed aggregation, joins, ranking, sampling, layout and side metrics."""
