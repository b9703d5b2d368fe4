"""DataFrame operators: text, records and n-grams, sparse linear algebra, link
ranking and item-based recommendation."""
