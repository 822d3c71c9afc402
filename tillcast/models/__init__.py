"""The four forecasting models. Rows stay on the executors; only aggregates and parameters are collected."""
