-- Each distinct unit row once (all 37 columns compared, NULLs equal).
SELECT DISTINCT * FROM crash_units
