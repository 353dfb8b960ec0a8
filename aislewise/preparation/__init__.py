"""Preprocess user tables into model inputs. All statistics are fitted on the training set only."""
