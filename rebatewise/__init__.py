"""rebatewise: Spark jobs for a receipt -> product match -> rebate operation.

The package is organised the way a data team would run it on a cluster:

* ``sources``    - table readers with declared schemas, and the shared work folder
* ``functions``  - column expressions (identifier keys, numeric text, labels, links)
* ``operators``  - reusable DataFrame -> DataFrame steps (latest version per key,
                   skew-safe ranking, calendars, pivots, multi-key dedupe, ...)
* ``plans``      - the jobs themselves, one function per report or table
* ``streaming``  - Structured Streaming versions of the continuously maintained jobs
"""

__version__ = "0.1.0"
