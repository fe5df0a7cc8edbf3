"""DataFrame-to-DataFrame operators and MLlib estimators."""
