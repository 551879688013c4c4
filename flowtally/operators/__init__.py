"""DataFrame operators.  Each takes and returns DataFrames and works on tables; those
without a global order or sort also work unchanged on streams."""
