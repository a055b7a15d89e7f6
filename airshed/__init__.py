"""Air-pollution exposure of schools and other places, computed with Spark."""

__version__ = "0.2.0"
