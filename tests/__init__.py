import os

# Limit BLAS to one thread, since busy-waiting threads would compete with the JVM for CPU.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
