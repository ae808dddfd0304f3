"""Relational reporting and table maintenance on Spark DataFrames.

Layers:

* ``sources``   - declared table schemas, readers and versioned table writes.
* ``functions`` - Column-level helpers (name keys, exact rounding, calendar dates).
* ``operators`` - reusable DataFrame operators (extreme rows, pivots, guards,
  key checks, set-based updates and deletes, hierarchy walks).
* ``plans``     - ready-made jobs for claim reserving, admissions clean-up,
  review ratings and social-network activity.
* ``streaming`` - Structured Streaming jobs built on the same operators.
"""

__version__ = "0.1.0"
