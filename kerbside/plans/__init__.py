"""The ride pipeline: the producer, the bronze, silver and gold layers, and the job that refreshes them."""
