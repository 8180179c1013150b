"""Loading landed files as a Structured Streaming file stream."""
