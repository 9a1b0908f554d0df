"""Column functions: every function takes and returns ``Column`` objects and
compiles to built-in Spark expressions, so it stays inside whole-stage code
generation."""
