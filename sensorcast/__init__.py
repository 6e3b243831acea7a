"""sensorcast: daily PM2.5 forecasting for a network of air-quality stations, on Spark.

Jobs read landed tables (stations, sensor CSV lines, feed payloads, stored
daily tables, earlier prediction files) and return DataFrames keyed by station.
"""
