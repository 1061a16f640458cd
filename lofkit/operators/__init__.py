"""DataFrame-to-DataFrame operators: search, scoring, ordering and reports."""
