"""Tests for rollbook."""
