"""basketlab: market-basket analysis on Spark DataFrames.

Given any table of (basket, item) pairs, basketlab builds baskets in either
direction, finds every set of items that occurs together in at least a chosen
number of baskets (level-wise Apriori search, optionally split into chunks as
in the two-pass SON method), counts exact supports, and renders the ordered
text report of candidates and frequent itemsets.

Sub-packages:

* ``sources``   - table loading and the line-numbered text scan of pair exports
* ``functions`` - column expressions (canonical itemsets, containment, rendering)
* ``operators`` - DataFrame operators (baskets, chunks, mining, support, report)
* ``plans``     - named jobs over the review, check-in and order tables
* ``streaming`` - Structured Streaming jobs and daily incremental batches
"""

__version__ = "0.1.0"
