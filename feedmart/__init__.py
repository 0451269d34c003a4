"""Load, model and analyse polled bike-share and weather feeds on Spark."""
