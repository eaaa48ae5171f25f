"""tillhouse: a Spark-native lakehouse for supermarket sales.

Raw till, app and master-data files land in a bronze layer, are typed,
deduplicated and cleaned into silver, and are aggregated into gold revenue
marts, dashboard figures, audits and forecasts. Every step is a lazy
DataFrame transformation, so Catalyst plans, prunes and distributes it.
"""

__version__ = "0.1.0"
