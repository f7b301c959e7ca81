"""Tests for the pricetide library."""
