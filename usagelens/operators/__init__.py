"""DataFrame-in, DataFrame-out operators: validation, typing, dimensions, reports, statistics."""
