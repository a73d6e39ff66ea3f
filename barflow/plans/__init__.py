"""Whole jobs: capture (responses to topic, archive and landing), analysis (bars to
indicators and chart datasets), topic replay with consumer offsets, and the flagship
slice over tick events."""
