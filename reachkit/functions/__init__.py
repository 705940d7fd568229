"""Column expressions shared by the operators: time buckets, audiences, line parsing, Bloom positions."""
