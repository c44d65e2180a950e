"""Tests for the corpus operators. All texts, pages, URLs and chat turns built by these tests are synthetic."""
