"""Dense numeric kernels that run inside Spark tasks, on one bounded Arrow batch at a time.

Limited to operations that are too slow as Spark array expressions: colour transforms,
convolution, pooling and their gradients. Filtering, sorting, batching, joins and aggregations
are done by Spark, in ``pixelmill.operators``.
"""
