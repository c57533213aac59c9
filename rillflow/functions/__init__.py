"""Column-level functions: strict number parsing, JSON kinds, labels, features and encoders."""
