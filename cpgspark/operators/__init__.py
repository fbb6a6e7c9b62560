"""DataFrame-to-DataFrame operators: extraction, events, stores, queries."""
