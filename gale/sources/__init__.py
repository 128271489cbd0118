"""Landed inputs: plant readings, weather and forecast payloads, capacity checkpoints and registry pages."""
