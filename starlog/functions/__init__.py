"""Column expressions shared by the jobs: validity rules, text parsing,
time arithmetic, bucketing, genre flags and seeded hashing.  Every function
returns a native Spark Column, so it runs inside whole-stage code generation."""
