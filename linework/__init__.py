"""linework: raw delimited lines to sorted summary reports, as Spark DataFrame jobs.

Subpackages:

* ``functions`` - column expressions for splitting, trimming and typing fields;
* ``operators`` - table operators: parsing, de-duplication, lookups, ordering, unions,
  quantiles and sampling;
* ``sources`` - line tables, text files, and the text report sink;
* ``plans`` - the salary, device and reading reports built from those operators;
* ``streaming`` - reports kept current as reading files land.

``linework.jobs`` runs each report over a folder of line tables.
"""

__version__ = "0.1.0"
