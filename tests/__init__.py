"""Tests for the loanlake package."""
