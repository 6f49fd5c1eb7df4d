"""Forecasting models: historical-mean baselines, least squares, trees, clusters, SVR and a neural network."""
