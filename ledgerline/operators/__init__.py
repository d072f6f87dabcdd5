"""DataFrame -> DataFrame operators: cleaning, casting, filters, features, aggregation, checks."""
