"""Whole jobs over a data folder of cohort tables."""
