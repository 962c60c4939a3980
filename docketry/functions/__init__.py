"""Native column expressions: each takes columns, returns a column and is evaluated in the JVM."""
