"""Jobs for preparing language-model training data and searching its embeddings."""
