"""Table loaders, topic scans and sinks."""
