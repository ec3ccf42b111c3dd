"""operators of trapline."""
