"""storelens: retail inventory, pricing and order analytics on Spark.

Every report is a plain DataFrame function over the retailer's raw exports,
saved ERP API pages, supplier stock files, saved web pages and lookup sheets.
Nothing reads the clock: each report takes an explicit ``as_of`` timestamp.
"""

__version__ = "0.1.0"
