"""Spark ML models that are trained on earlier rows and applied to later ones."""
