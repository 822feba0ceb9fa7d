"""DataFrame transformations used to compose the jobs and queries."""
