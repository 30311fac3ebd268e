"""Click model features, training, evaluation and versioning."""
