"""streaming of trapline."""
