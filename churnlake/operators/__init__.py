"""DataFrame operators: surrogate keys, joins, aggregates, data checks and profiles."""
