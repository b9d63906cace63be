"""The traffic forecaster: a one-layer LSTM with a linear output, in NumPy.

The maths runs inside Spark tasks (Pandas UDFs and grouped maps); the driver
only ever holds one set of parameters.
"""
