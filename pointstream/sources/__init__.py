"""Readers that turn stored tables, bus messages, MQTT readings and text into points."""
