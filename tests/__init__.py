"""Tests for the haulmetry library."""
