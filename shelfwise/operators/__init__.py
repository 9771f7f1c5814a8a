"""DataFrame -> DataFrame building blocks of the lending jobs."""
