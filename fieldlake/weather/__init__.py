"""Compare sensor measurements with the weather forecast."""
