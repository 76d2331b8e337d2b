"""The core pipeline: load the feeds, build the quarterly reports and publish them."""
