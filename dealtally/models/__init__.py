"""ML jobs trained on the feeds: scoring, estimation, forecasting, segmentation and explanation."""
