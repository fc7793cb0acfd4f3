"""Analyse census block groups and train models to predict their house value band."""
