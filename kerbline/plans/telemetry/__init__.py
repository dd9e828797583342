"""Car sensor readings: ordering, sessions, segments and driving style."""
