"""Column expressions: payload decoding, numbers and times, calendar parts, SQL functions."""
