"""Tests for the airshed library."""
