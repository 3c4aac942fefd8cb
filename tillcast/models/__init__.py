"""Feature encoding, MLlib tree models, hyperparameter tuning, saved runs and model explanations."""
