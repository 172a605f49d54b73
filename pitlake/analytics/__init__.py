"""Reports on seasons, careers, races, laps and pit stops."""
