"""Machine learning on readings with MLlib: fault classification, model evaluation and driving style clustering."""
