"""Column expressions that use only built-in functions and ignore the session time zone."""
