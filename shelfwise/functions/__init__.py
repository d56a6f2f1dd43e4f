"""Column expressions: lenient number parsing, age bands, hashing and labels.

All of them are native Spark expressions except the two-decimal label, so they
run inside whole-stage code generation without a Python worker.
"""
