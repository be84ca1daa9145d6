"""procurisk: procurement and supplier-risk analytics on Spark.

The library works over an eight-table procurement star schema (suppliers,
products, plants, purchase orders, scorecards, disruptions, inventory and the
supplier dependency network).  Every analysis is a ``DataFrame -> DataFrame``
function; jobs that publish files take explicit input and output locations.

Sub-packages:

* ``sources``    declared schemas, table reading, conforming and writing
* ``functions``  column helpers shared by the analyses (rounding, flags)
* ``operators``  the analyses themselves, grouped by subject
* ``models``     feature scaling, stratified split, random and isolation forests
* ``plans``      end-to-end jobs and ``(spark, data_dir)`` entry points
* ``streaming``  Structured Streaming ingestion and running totals
"""

__version__ = "0.1.0"
