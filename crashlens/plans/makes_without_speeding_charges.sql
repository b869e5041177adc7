-- Makes (NULL a value) of all units minus the makes of units in crashes with a 'SPEED' charge.
SELECT VEH_MAKE_ID FROM crash_units
EXCEPT
SELECT VEH_MAKE_ID FROM crash_units
WHERE CRASH_ID IN (SELECT CRASH_ID FROM crash_charges WHERE contains(CHARGE, 'SPEED'))
