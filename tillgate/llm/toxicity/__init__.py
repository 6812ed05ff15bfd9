"""Toxicity scoring with a weighted lexicon that can be extended and reweighted using labelled documents."""
