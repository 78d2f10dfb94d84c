"""Preprocessing, word embeddings, classifiers, hyperparameter search and scoring."""
