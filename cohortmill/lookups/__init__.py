"""Small lookup queries for tracing a published metric back to its source rows, step by step."""
