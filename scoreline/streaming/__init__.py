"""Structured Streaming jobs of the score service.

Broker time is the largest publish time that has arrived. Messages arrive in
publish-time order, so the broker time at an event's arrival is its own publish
time, and whether an event is on time, late or dropped is decided per row. The
Spark watermark is set on ``publish_time`` with the allowed disorder as delay,
which makes ``watermark >= window end`` the moment a window closes; per-key state
uses event-time timeouts on that watermark.
"""
