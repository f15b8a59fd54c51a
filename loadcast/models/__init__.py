"""Training, scoring and explaining tree ensembles."""
