"""DataFrame-to-DataFrame operators: cleaning, aggregation, scoring, models."""
