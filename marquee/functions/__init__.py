"""Column helpers and the few vectorized Python functions the jobs use."""
