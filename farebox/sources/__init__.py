"""Table readers, the raw upload reader and the sinks."""
