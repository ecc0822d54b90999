"""DataFrame operators: windows, ordering, matching, moving averages."""
