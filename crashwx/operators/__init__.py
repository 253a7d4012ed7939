"""Table operators: each takes and returns DataFrames and is built from Spark expressions."""
