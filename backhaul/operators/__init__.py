"""Pure DataFrame transformations that never read the system clock or modify stored tables."""
