"""Tests for the headsign library."""
