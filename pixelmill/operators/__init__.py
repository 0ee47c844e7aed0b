"""DataFrame transformations used to build the jobs in ``pixelmill.plans``."""
