"""DataFrame operators: counting, keyed merges, estimates, fits and text sinks."""
