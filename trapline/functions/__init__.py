"""functions of trapline."""
