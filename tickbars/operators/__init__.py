"""DataFrame -> DataFrame operators; none of them does I/O or builds a session."""
