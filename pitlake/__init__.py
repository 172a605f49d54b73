"""Pitlake: a motor-racing data lake on plain PySpark, from weekly raw files to standings."""

__version__ = "0.1.0"
