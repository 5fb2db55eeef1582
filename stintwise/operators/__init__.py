"""DataFrame operators: cleaning, as-of joins, sequence and physics features,
fitted encoders, splits, metrics and reports."""
