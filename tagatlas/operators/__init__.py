"""DataFrame -> DataFrame building blocks of the text, geo and tag jobs."""
