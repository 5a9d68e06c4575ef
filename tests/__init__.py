"""Tests for the tripleloom library."""
