"""Jobs that turn a raw document table into language-model training data."""
