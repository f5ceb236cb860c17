"""DataFrame operators: text analysis, indexing, latent models, search and evaluation."""
