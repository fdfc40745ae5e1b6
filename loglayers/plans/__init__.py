"""End-to-end plans: the layer flow, publishing, incremental loads, jobs."""
