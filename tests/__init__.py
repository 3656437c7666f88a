"""Tests for the logpulse package."""
