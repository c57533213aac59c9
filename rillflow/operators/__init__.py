"""DataFrame operators: cleaning, profiling, scaling, rolling windows, analytics, change capture
and models."""
