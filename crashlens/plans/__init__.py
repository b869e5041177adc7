"""Query plans over the crash tables: the standard analyses, their variants and profiles."""
