"""Models trained on warehouse data: ratings, classifiers, forecasts and clustering."""
