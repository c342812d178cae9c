"""DataFrame-to-DataFrame transformations. Operators do not read input tables or write results."""
