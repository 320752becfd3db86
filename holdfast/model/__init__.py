"""Churn model features, training, scoring, versioning and evaluation."""
