"""Prediction, clustering and scoring models trained on playbacks, documents and requests."""
