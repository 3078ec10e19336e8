"""Test suite for stationlake."""
