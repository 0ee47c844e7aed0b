import os

# The brute-force implementations multiply many tiny matrices, which is slower with threaded BLAS.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
