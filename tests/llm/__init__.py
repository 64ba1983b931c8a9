"""Tests for the corpus operators. All texts, addresses and vectors are synthetic."""
