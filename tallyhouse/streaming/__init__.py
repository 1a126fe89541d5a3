"""File stream sources, and sinks with exactly-once semantics across restarts."""
