"""plans of trapline."""
