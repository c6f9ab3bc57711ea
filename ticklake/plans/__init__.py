"""The layer refresh: a fixed sequence of two streams and three batch overwrites."""
