"""DataFrame-to-DataFrame operators: validation, parsing, changes, replay, reports."""
