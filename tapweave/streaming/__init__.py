"""Tables incrementally updated by Structured Streaming from packet, file and file change feeds."""
