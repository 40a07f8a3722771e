"""Fraud models built on Spark MLlib.

A ``Recipe`` defines a training configuration. A ``TrainingSet`` fits a recipe to produce a ``FraudModel``, which
scores raw rows in batch or streaming mode.
"""
