"""DataFrame-to-DataFrame operators: relational, aggregate, statistics,
sampling, partitions, TF-IDF matching, frequent patterns and graphs."""
