"""DataFrame-to-DataFrame operators: parsing, exclusion, summing and ranking."""
