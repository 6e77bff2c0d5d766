"""Fitting, saving, loading and applying the flood model and the three-class risk model."""
