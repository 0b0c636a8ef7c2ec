"""Reusable DataFrame operators: latest-per-key, ranking, histograms, profiles, cosine."""
