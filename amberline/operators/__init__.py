"""DataFrame transformations that do not modify stored state."""
