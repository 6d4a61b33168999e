"""Column expressions: path dates, keys, JSON members, time labels, classifications."""
