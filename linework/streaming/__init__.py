"""Reports kept current as reading files land, on Structured Streaming."""
