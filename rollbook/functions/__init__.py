"""Column expressions for parsing, normalizing and rounding values. All run inside the JVM.

Arguments of type ``str`` are column names or Spark SQL expressions. Longer expressions are built as
SQL strings because every ``Column`` operator costs about a dozen JVM calls, which adds up to seconds
for a plan that cleans five tables.
"""
