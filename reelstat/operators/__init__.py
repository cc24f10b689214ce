"""DataFrame -> DataFrame operators: cleaning, profiling, tags, periods, ranking, running totals,
requests, key-value store, benchmark runs, components, sampling, the score model and words."""
