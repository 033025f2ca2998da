"""DataFrame → DataFrame operators shared by batch reports and streaming jobs."""
