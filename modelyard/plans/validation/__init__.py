"""Cross-validation folds, holdout splits and shuffling for model validation."""
