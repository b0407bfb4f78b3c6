"""pricepoint: retail pricing and sales analytics on Apache Spark.

The library loads a retail chain's dimension files, price-change logs and
sales scans, prices every sale at the moment it happened, and reports units,
revenue, cost and profit in US dollars.  Everything is expressed with the
DataFrame API so that Catalyst and Tungsten plan the work; modules are:

* ``sources``    -- readers for raw tables, text lines and warehouse tables
* ``functions``  -- column expressions (parsing, fiscal calendar, money)
* ``operators``  -- DataFrame -> DataFrame building blocks (loads, pricing,
                    enrichment, KPIs, reports, clustering)
* ``plans``      -- end-to-end jobs that read a source folder and write
                    warehouse tables
* ``streaming``  -- incremental ingestion and continuously maintained tables
"""

__version__ = "0.1.0"
