"""NumPy kernels that run inside Spark tasks for logic SQL cannot express: tree fitting and traversal.

Each kernel processes one Arrow batch or one series. Spark handles grouping, joins and salting.
"""
