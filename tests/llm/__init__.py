"""Tests for the training-data operators. All texts, pages, URLs and conversations are synthetic."""
