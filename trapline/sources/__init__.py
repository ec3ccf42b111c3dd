"""sources of trapline."""
