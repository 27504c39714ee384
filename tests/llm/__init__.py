"""Tests for the corpus operators. All texts, URLs and labels built in these tests are synthetic."""
