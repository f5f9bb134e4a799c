"""DataFrame -> DataFrame operators over the log tables."""
