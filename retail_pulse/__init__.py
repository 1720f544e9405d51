"""Spark-native monthly retail sales and loyalty KPI reporting.

From sales lines, transaction headers, loyalty cards, sites and stores the
library computes, for each report month, country and store chain: revenue,
cardholder share, transactions, households, articles, promotions and the
stable / gained / lost households of rolling twelve-month windows.  Country
rules are plain data (:mod:`retail_pulse.profiles`); a multi-month backfill is
a single DataFrame plan (:mod:`retail_pulse.plans.report`); reloading replaces
only the affected month and country partitions (:mod:`retail_pulse.sinks`).
"""

__version__ = "0.1.0"
