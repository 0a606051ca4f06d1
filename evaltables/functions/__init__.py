"""Column-level building blocks shared by the operators: payload parsing, the winner rule,
the time grid and exact rounding. All are built-in Spark expressions, so they stay in the JVM."""
