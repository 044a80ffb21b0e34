"""Tests for the training-data operators. All texts, including abusive and malformed ones, are synthetic."""
