"""DataFrame operators: cohort, ranking, regression, survival, genetics, causal and ML building blocks."""
