"""Permit classification from description text, using TF-IDF features and logistic regression."""
