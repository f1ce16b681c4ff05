"""DataFrame -> DataFrame operators; column names are parameters with sensible defaults."""
