"""Readers of landed inputs: stations, feed payloads, sensor CSV lines, prediction files, stores."""
