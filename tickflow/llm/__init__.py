"""Preparation of text corpora for training language models: de-duplication,
quality and toxicity scores, personal data, mixing, packing, language-model
scores and vector search, each as a function from DataFrames to a DataFrame."""
