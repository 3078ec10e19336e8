"""Spatial analyses that compare each place with its neighbours."""
