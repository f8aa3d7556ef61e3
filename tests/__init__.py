"""Tests for the paystar library."""
