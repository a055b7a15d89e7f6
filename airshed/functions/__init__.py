"""Column expressions: text cleaning, calendar, map projection, WKB and marker style."""
