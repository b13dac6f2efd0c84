"""DataFrame operators over the link store."""
