"""Tests for the corpus operators. All texts, URLs and junk content are synthetic."""
