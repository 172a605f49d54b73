"""Ratings, networks and learned models of drivers, teams and races."""
