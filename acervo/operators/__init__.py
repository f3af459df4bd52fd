"""Generic DataFrame operators: dedup, rules, lookups, checks, reports, quantiles, sampling, diffs, graphs."""
