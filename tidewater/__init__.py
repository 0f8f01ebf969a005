"""tidewater: warehouse batch and change-capture jobs written as Spark DataFrame plans.

Subpackages:

* ``functions``  - column expressions (decoders, exact money math, JSON helpers)
* ``operators``  - DataFrame -> DataFrame building blocks (reshaping, joins,
  aggregations, ordering, schema conformance)
* ``sources``    - readers for files, catalog tables, JDBC, workbooks and
  wide-column cell exports
* ``sinks``      - catalog/path table maintenance and CSV/ZIP exports
* ``streaming``  - change-log streams: reading, filtering, decoding, keyed apply
* ``plans``      - the end-to-end jobs and reports built from the pieces above

Every job takes the SparkSession and a folder of input tables; nothing is
collected to the driver except small bounded metadata (partition counts).
"""

__version__ = "0.1.0"
