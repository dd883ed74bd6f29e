"""Machine learning models trained on gazetteer data."""
