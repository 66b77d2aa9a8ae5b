"""DataFrame -> DataFrame operators over the declared tables."""
