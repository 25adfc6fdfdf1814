"""Seat-subsidy pricing and stratified randomization for shared-taxi field trials, built on PySpark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` readers and
writers, ``plans`` batch jobs and ``streaming`` streaming jobs.
"""

__version__ = "0.1.0"
