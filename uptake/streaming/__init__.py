"""Structured Streaming jobs."""

from uptake.streaming.history_stream import stream_entity_history
from uptake.streaming.outcome_stream import stream_forecast_monitor

__all__ = ["stream_entity_history", "stream_forecast_monitor"]
