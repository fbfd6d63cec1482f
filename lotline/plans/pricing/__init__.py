"""Price models trained on the predictors produced by the preparation pipeline."""
