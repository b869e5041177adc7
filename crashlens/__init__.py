"""crashlens: road-crash record analytics on Spark.

Loads the related tables of a crash-records extract (units, persons, charges,
property damage, licence endorsements and restrictions) from Parquet, plain
CSV or zipped CSV deliveries, removes exact repeated rows, profiles them and
answers parameterised questions about fatalities, casualties, contributing
factors, insurance and offences. Every analysis is a lazy Spark DataFrame.
"""

__version__ = "0.1.0"
